"""What the text operators share: reading documents, shared scratch tables, Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.inputs import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of every row of the ``documents`` table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share.

    Where it is unset, a local session gets a temporary folder of its own; a
    cluster has to name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Scratch:
    """Intermediate tables of one run, in a new folder under the shared one.

    A kept table has no lineage behind it, so a lost executor costs a read and
    not a recomputation.  ``drop`` deletes only tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{label}-{uuid4().hex}"
        self.tables: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.tables[name] = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.tables.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def filter_texts(docs: DataFrame, keep: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """Rows of ``docs`` whose text passes, all columns unchanged.

    ``keep`` is called once in each task and returns the function that judges
    a batch of texts (nulls come as empty ones).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = keep()
        for batch in batches:
            yield batch.filter(pa.array(judge(texts_of(batch)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The batch's texts, null ones as empty strings."""
    return batch.column(column).cast(pa.string()).fill_null("")
