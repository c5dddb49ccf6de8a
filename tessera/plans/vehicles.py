"""Regression jobs over ``vehicle_specs`` (car dimensions; '?' marks missing text values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.session import fresh_dir
from tessera.sources.sinks import parquet_sink, read_csv_text
from tessera.sources.tables import read_table

DIMENSIONS = ["length", "width", "height"]
REG, L1, MAX_ITER = 0.3, 0.8, 10


#: A decimal number, with or without point and exponent.
NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def load_specs(spark: SparkSession, path: str, missing: str = "?", out_dir: str | None = None) -> DataFrame:
    """Loads a CSV file with a header, writes it as a typed table and reports its columns.

    A column's type is the narrowest of int, bigint, double and string that holds all its cells but the ``missing``
    ones, which become NULL.  One pass over the text decides all types.  Returns ``(position, col_name, data_type,
    n_missing)``.
    """
    text = read_csv_text(spark, path)
    checks = []
    for k, name in enumerate(text.columns):
        cell = F.when(F.col(f"`{name}`") != missing, F.col(f"`{name}`"))
        whole = cell.rlike("^-?[0-9]+$")
        checks += [F.count_if(F.col(f"`{name}`") == missing).alias(f"missing{k}"),
                   F.bool_and(F.when(cell.isNotNull(), whole & cell.try_cast("int").isNotNull())).alias(f"int{k}"),
                   F.bool_and(F.when(cell.isNotNull(), whole & cell.try_cast("bigint").isNotNull())).alias(f"bigint{k}"),
                   F.bool_and(cell.rlike(NUMBER)).alias(f"double{k}")]
    found = text.agg(*checks).first()
    report = [(k + 1, name, next((t for t in ("int", "bigint", "double") if found[f"{t}{k}"]), "string"), found[f"missing{k}"])
              for k, name in enumerate(text.columns)]
    typed = [F.when(F.col(f"`{name}`") != missing, F.col(f"`{name}`")).try_cast(kind).alias(name) for _, name, kind, _ in report]
    parquet_sink(text.select(typed), out_dir or fresh_dir(spark, "vehicle-specs"))
    return spark.createDataFrame(report, "position int, col_name string, data_type string, n_missing bigint")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "vehicle_specs")
    for c in ["wheel_base", *DIMENSIONS]:
        df = df.where(F.col(c).isNotNull())
    return df.withColumn("doors_label", F.when(F.col("num_of_doors") == "four", 1.0).otherwise(0.0))


def wheel_base_model(spark: SparkSession, data_dir: str):
    return ml.linear_regression(_rows(spark, data_dir), DIMENSIONS, "wheel_base", MAX_ITER, REG, L1)


def vehicle_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients of wheel base on length, width and height."""
    model = wheel_base_model(spark, data_dir)
    return spark.createDataFrame(ml.coefficient_rows(model, DIMENSIONS), "term string, value double")


def regression_summary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training summary: ``(metric, value)`` rows (RMSE, R squared, iterations, objective
    history) and the per-row residuals."""
    model = wheel_base_model(spark, data_dir)
    s = model.summary
    rows = [("rmse", float(s.rootMeanSquaredError)), ("r2", float(s.r2)),
            ("iterations", float(s.totalIterations))]
    rows += [(f"objective_{i}", float(v)) for i, v in enumerate(s.objectiveHistory)]
    return spark.createDataFrame(rows, "metric string, value double"), s.residuals


def vehicle_regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each car's wheel base lies from the model's: ``(spec_id, wheel_base, prediction, residual)``."""
    cars = ml.assemble(_rows(spark, data_dir), DIMENSIONS)
    return wheel_base_model(spark, data_dir).transform(cars).select(
        "spec_id", "wheel_base", "prediction", (F.col("wheel_base") - F.col("prediction")).alias("residual"))


def door_model(spark: SparkSession, data_dir: str, family: str):
    return ml.logistic(_rows(spark, data_dir), DIMENSIONS, "doors_label", family, MAX_ITER, REG, L1)


def vehicle_logistic_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic coefficients for four doors against the rest."""
    model = door_model(spark, data_dir, "binomial")
    return spark.createDataFrame(ml.coefficient_rows(model, DIMENSIONS), "term string, value double")


def vehicle_logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax coefficient matrix and intercepts, one row per (class, term)."""
    model = door_model(spark, data_dir, "multinomial")
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for c in range(matrix.shape[0]):
        rows.append((c, "intercept", float(intercepts[c])))
        rows += [(c, f, float(matrix[c][i])) for i, f in enumerate(DIMENSIONS)]
    return spark.createDataFrame(rows, "class int, term string, value double")


def vehicle_regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, R squared, iteration count and objective history of the wheel-base model."""
    return regression_summary(spark, data_dir)[0]
