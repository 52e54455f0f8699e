"""Helpers for applying Python functions to text on executors, in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from harvestlake.llm.documents import text_or_empty
from harvestlake.session import configure, set_defaults

Built = TypeVar("Built")

# Keep batches small: words, hashes and ids use tens of times the memory of the source text. A batch
# includes the whole row that reaches this limit, so a text is never split.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def _configure_batch_session(spark: SparkSession) -> None:
    set_defaults(configure(spark), _BATCH_SETTINGS)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def batch_udf(
    func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF. It must return one result per element of its input array."""
    _configure_batch_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    return F.arrow_udf(apply, spark_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Transform each non-empty Arrow batch of ``df`` with ``func``."""
    _configure_batch_session(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from func(pa.Table.from_batches([batch])).to_batches()

    return df.mapInArrow(apply, schema)


def count_values(
    docs: DataFrame,
    extract_values: Callable[[pa.Array], pa.Array],
    name: str,
    value_type: str,
) -> DataFrame:
    """Count corpus-wide occurrences of each value ``extract_values`` returns for batches of texts.

    Counts are pre-aggregated per batch and per task before the shuffle to avoid hot keys.
    """

    def count_batch(batch: pa.Table) -> pa.Table:
        value_counts = extract_values(batch["text"].combine_chunks()).value_counts()
        return pa.table(
            {name: value_counts.field("values"), "count": value_counts.field("counts")}
        )

    counts = map_batches(
        docs.select(text_bytes()), count_batch, f"{name} {value_type}, count long"
    )
    return counts.groupBy(name).agg(F.sum("count").alias("count"))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs: Any
) -> Callable[[], Built]:
    """Broadcast ``inputs`` and return a getter that lazily evaluates ``factory(*inputs)`` in tasks.

    ``inputs`` must be bounded in size. Spark caches a broadcast value for the lifetime of a Python
    worker, so the factory runs once per worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["inputs"])
            del state["inputs"]
        return state["built"]

    return get_or_create
