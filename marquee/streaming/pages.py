"""Classifying web pages as they arrive, with a classifier trained once and saved.

Training writes the categories, the scaling and the weights to a folder of their own.  The
stream reads them from there, scores every readable line and quarantines the others; each
batch is appended once, also when it runs again after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features as feat
from marquee.operators import linear
from marquee.sources.pages import parse_examples, quarantined_lines, split_lines
from marquee.sources.tables import SCHEMAS
from marquee.streaming.changes import append_batch, read_changes

SCORED_SCHEMA = "line_id bigint, page_id bigint, score double, prediction double"


@dataclass(frozen=True)
class PageClassifier:
    """Logistic regression on one-hot categories and numeric features, standardized together."""

    categories: feat.CategoryIndex
    scaler: feat.Scaler
    model: linear.LinearModel

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction``.  A category that training never saw sets no position."""
        return self.model.predict(self.scaler.transform(self.categories.one_hot(examples)))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = self.categories.table.sparkSession
        self.categories.table.write.parquet(f"{path}/categories")
        row = (self.categories.width, list(self.scaler.means), list(self.scaler.stds), list(self.model.weights), self.model.iterations_run)
        spark.createDataFrame([row], "width int, means array<double>, stds array<double>, weights array<double>, steps int") \
            .coalesce(1).write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PageClassifier:
        row = spark.read.parquet(f"{path}/parameters").first()
        return cls(feat.CategoryIndex(spark.read.parquet(f"{path}/categories"), row["width"]),
                   feat.Scaler(tuple(row["means"]), tuple(row["stds"])),
                   linear.LinearModel(linear.LOGISTIC, tuple(row["weights"]), row["steps"]))


def train_page_classifier(examples: DataFrame, iterations: int = 10) -> PageClassifier:
    """Fit categories, scaling and weights on labelled examples."""
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    categories = feat.fit_category_index(examples)
    encoded = categories.one_hot(examples)
    scaler = feat.fit_scaler(encoded)
    model = linear.fit_logistic(scaler.transform(encoded), iterations=iterations)
    examples.unpersist()
    return PageClassifier(categories, scaler, model)


def classify_pages_stream(spark: SparkSession, source: str, after_line: int, model_path: str, table_path: str, quarantine_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score every line with an id above ``after_line`` that is available now, then stop."""
    classifier = PageClassifier.load(spark, model_path)
    reader = spark.readStream.schema(SCHEMAS["page_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def classify(batch: DataFrame, epoch_id: int) -> None:
        lines = split_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        append_batch(quarantined_lines(lines, labelled=False).select("line_id", "reason"), epoch_id, quarantine_path)
        scored = classifier.predict(parse_examples(lines, labelled=False))
        append_batch(scored.select("line_id", "page_id", "score", "prediction"), epoch_id, table_path)
        lines.unpersist()

    query = (reader.parquet(source).where(F.col("line_id") > after_line).writeStream.foreachBatch(classify)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_classified_pages(spark: SparkSession, table_path: str) -> DataFrame:
    return read_changes(spark, table_path, SCORED_SCHEMA).drop("epoch")
