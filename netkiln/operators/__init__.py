"""DataFrame operators for preparing examples, scoring them and analysing training runs."""
