"""Network specifications and the minibatch computations that run inside Spark tasks."""
