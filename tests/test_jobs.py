"""End-to-end tests that run the jobs through the CLI and as ``pyspark.ml`` stages."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from netkiln.cli import main
from netkiln.functions.text import Analyzer, strip_digits
from netkiln.jobs.regression import train_tabular_regressor
from netkiln.jobs.text import score_texts
from netkiln.ml import NetworkEstimator
from netkiln.nn import presets
from netkiln.operators.corpus import labeled_examples
from netkiln.operators.evaluation import confusion_matrix, regression_errors
from netkiln.operators.scoring import predict_classes, predict_values
from netkiln.plans import inputs
from netkiln.sources.commits import KeyedTable, read_table
from netkiln.sources.examples import examples_from_arrays, read_examples
from netkiln.sources.models import (
    classifier_locations,
    load_model,
    load_text_classifier,
    save_text_classifier,
)
from netkiln.sources.tables import load_table, scan_table
from netkiln.training.log import TrainingLog
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "arguments",
    [
        "train-text 32 2 corpus model words",
        "train-text 0 2 corpus model words labels",
        "train-images images two model 32",
        "train-images images 2 model 32 more",
        "stream nothing landing output",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_reloaded_ngram_model_reproduces_training_report(
    spark, tiny_dir, tmp_path, capsys
):
    locations = classifier_locations(str(tmp_path))
    examples = labeled_examples(scan_table(spark, tiny_dir, "corpus_lines"))
    options = "--embedding 4 --hidden 4 --longest-ngram 2 --min-count 3 --no-use-unk --stop-words bael zua".split()
    main(
        [
            "train-text",
            "16",
            "1",
            inputs.export_corpus_files(spark, tiny_dir),
            *locations,
            *options,
        ]
    )
    (report,) = read_table(spark, f"{tmp_path}/model.reports/epochs").collect()
    assert f"correct {report.correct}, accuracy" in capsys.readouterr().out

    examples.selectExpr("line_id AS text_id", "text AS body").write.parquet(
        f"{tmp_path}/texts"
    )
    main(["score-texts", *locations, f"{tmp_path}/texts", f"{tmp_path}/predictions"])
    scored = read_table(spark, f"{tmp_path}/predictions").join(
        examples, F.col("text_id") == F.col("line_id")
    )
    assert scored.where("label = prediction").count() == report.correct
    assert scored.where("prediction IS NOT NULL").count() == report.examples


def test_loading_model_requires_its_custom_tokenizer(spark, tiny_dir, tmp_path):
    def split_on_spaces(text):
        return F.split(text, " ")

    locations = classifier_locations(str(tmp_path))
    analyzer = Analyzer(strip_digits, split_on_spaces, ("the",), 2)
    save_text_classifier(
        replace(inputs.review_classifier(spark, tiny_dir), analyzer=analyzer),
        *locations,
    )
    with pytest.raises(ValueError, match="tokenizer"):
        score_texts(
            spark,
            *locations,
            f"{tiny_dir}/incoming_texts.parquet",
            f"{tmp_path}/predictions",
        )
    assert (
        load_text_classifier(spark, *locations, tokenizer=split_on_spaces).analyzer
        == analyzer
    )


def test_export_train_and_score_images_end_to_end(spark, tiny_dir, odd_dir, tmp_path):
    export_args = [
        "export-images",
        inputs.export_idx_files(spark, tiny_dir),
        f"{tmp_path}/sets",
    ]
    main(export_args)
    with pytest.raises(FileExistsError):
        main(export_args)
    main([*export_args, "--overwrite"])
    main(
        [
            "train-images",
            f"{tmp_path}/sets",
            "2",
            f"{tmp_path}/model",
            "8",
            "--learning-rate",
            "0.003",
        ]
    )
    scored = predict_classes(
        load_model(spark, f"{tmp_path}/model"),
        read_examples(spark, f"{tmp_path}/sets", "train"),
    )
    logged = TrainingLog(spark, f"{tmp_path}/model.reports/log").evaluations()
    assert_same_rows(confusion_matrix(scored), logged.where("epoch = 1").drop("epoch"))

    for _ in range(2):
        main(
            [
                "score-images",
                f"{tmp_path}/model",
                f"{odd_dir}/digit_images.parquet",
                f"{tmp_path}/predictions",
            ]
        )
    predictions = KeyedTable(spark, f"{tmp_path}/predictions", ["image_id"]).read()
    rejected = read_table(
        spark, f"{tmp_path}/predictions.reports/quarantine"
    ).distinct()
    assert (
        predictions.count() + rejected.count()
        == load_table(spark, odd_dir, "digit_images").count()
    )


def test_training_with_test_set_populates_dashboard_tables(spark, tiny_dir, tmp_path):
    main(
        [
            "train-images-with-test",
            inputs.export_idx_files(spark, tiny_dir),
            str(tmp_path),
            "--epochs",
            "2",
        ]
    )
    weight_stats = (
        TrainingLog(spark, f"{tmp_path}/log")
        .average_statistics()
        .where("measure = 'weights'")
    )
    assert set(weight_stats.select("epoch", "layer").collect()) == {
        (e, layer) for e in (0, 1) for layer in (0, 2, 4, 5)
    }
    last = weight_stats.where("epoch = 1").toPandas()
    saved = load_model(spark, f"{tmp_path}/model").network.weights
    assert (last.low.min(), last.high.max(), last.n_values.sum()) == (
        saved.min(),
        saved.max(),
        saved.size,
    )


def test_stream_command_loads_model_for_its_job(spark, tiny_dir, tmp_path):
    scan_table(spark, tiny_dir, "digit_images").write.parquet(f"{tmp_path}/landing")
    model_args = ["--model-at", tiny_dir, "--network", "digits_classic"]
    main(
        [
            "stream",
            "image-evaluation",
            f"{tmp_path}/landing",
            str(tmp_path),
            *model_args,
        ]
    )
    image_count = (
        read_table(spark, f"{tmp_path}/confusion_matrix")
        .agg(F.sum("images"))
        .first()[0]
    )
    assert image_count == inputs.labeled_images(spark, tiny_dir).count()


def test_regressor_learns_xor_from_scratch(spark, tmp_path):
    xor_df = examples_from_arrays(
        spark, [[0, 0], [0, 1], [1, 0], [1, 1], [1]], [[0], [1], [1], [0], [1]]
    )
    xor_df.write.parquet(f"{tmp_path}/rows")
    main(
        f"fit-regressor {tmp_path}/rows {tmp_path} --hidden-widths 32 --learning-rate 0.3 --steps 60".split()
    )
    predictions = read_table(spark, f"{tmp_path}/predictions").toPandas()
    np.testing.assert_allclose(predictions.prediction, predictions.target, atol=0.25)
    assert read_table(spark, f"{tmp_path}/quarantine").first().status == "wrong_width"
    assert sorted(
        row.n_params for row in read_table(spark, f"{tmp_path}/summary").collect()
    ) == [33, 96]


@pytest.fixture
def points(spark):
    coordinates = spark.range(1500).selectExpr("id", "sin(id) AS a", "cos(3 * id) AS b")
    return coordinates.selectExpr("*", "a - 2 * b AS value", "int(a > b) AS label")


def test_saved_regressor_includes_feature_scaling(spark, points, tmp_path):
    df = points.selectExpr(
        "id",
        "a * 1e6 + 3e6 AS big",
        "b / 1e4 AS small",
        "7 AS flat",
        "500 * value + 9e3 AS y",
    )
    feature_cols = ["big", "small", "flat"]
    errors = train_tabular_regressor(
        df, feature_cols, "y", F.col("id") >= 1200, str(tmp_path)
    ).collect()
    assert {row.split: row.examples for row in errors} == {"train": 1200, "test": 300}
    assert all(row.r2 > 0.98 for row in errors)
    unscaled_df = df.select(
        F.array(*feature_cols).alias("features"), F.col("y").alias("target")
    )
    assert (
        regression_errors(predict_values(load_model(spark, str(tmp_path)), unscaled_df))
        .first()
        .r2
        > 0.98
    )


def test_classifier_fits_saves_and_loads_in_pipeline(points, tmp_path):
    estimator = NetworkEstimator(
        presets.linear_softmax((2,), 2), maxIter=2, stepSize=0.3
    )
    Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), estimator]
    ).save(f"{tmp_path}/plan")
    fitted = Pipeline.load(f"{tmp_path}/plan").fit(points)
    fitted.save(f"{tmp_path}/fitted")
    scored = PipelineModel.load(f"{tmp_path}/fitted").transform(points)
    assert scored.collect() == fitted.transform(points).collect()
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored) > 0.9
    )


def test_regressor_works_with_spark_evaluator(points):
    spec = presets.mlp_regressor(hidden_widths=(), learning_rate=0.3)
    df = points.withColumn("inputs", F.array("a", "b"))
    model = NetworkEstimator(
        spec, featuresCol="inputs", labelCol="value", predictionCol="guess", maxIter=2
    ).fit(df)
    assert (
        RegressionEvaluator(labelCol="value", predictionCol="guess").evaluate(
            model.transform(df)
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "odd_row",
    ["array(double('nan'), 0D), 1D", "array(1D), 1D", "array(1D, 0D), 2D", "null, 0D"],
)
def test_fit_raises_on_invalid_rows(spark, points, odd_row):
    df = points.selectExpr("array(a, b) AS features", "label").union(
        spark.sql(f"SELECT {odd_row}")
    )
    with pytest.raises(ValueError, match="1 rows"):
        NetworkEstimator(presets.linear_softmax((2,), 2)).fit(df)


def test_skipped_rows_and_partitioning_do_not_affect_weights(spark, points):
    clean_df = points.selectExpr("array(a, b) AS features", "label")
    dirty_df = clean_df.union(
        spark.sql("SELECT array(double('nan'), 0D), 1")
    ).repartition(5)
    estimator = NetworkEstimator(
        presets.linear_softmax((2,), 2, precision="float64"), handleInvalid="skip"
    )
    np.testing.assert_allclose(
        *(estimator.fit(df).model.network.weights for df in (clean_df, dirty_df)),
        atol=1e-12,
    )
