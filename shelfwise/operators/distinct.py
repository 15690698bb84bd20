"""Exact distinct counts at multiple grains, shuffling each input row only once.

Grouping sets duplicate every row for each grain before the shuffle. Here rows are first partitioned
by the counted value. Counts over disjoint values are additive, so only partial counts are shuffled again.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwise.functions.numbers import sum_columns
from shelfwise.operators.grouping import Grains, grain_keys
from shelfwise.operators.sizes import sort_for_compression

Batches = Iterator[pa.RecordBatch]

# Approximate number of rows that a task aggregates at a time.
CHUNK_ROWS = 100_000


def count_values(
    rows: DataFrame,
    grains: Grains,
    counted: str,
    name: str,
    summing: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct non-null values of `counted` exactly at each grain, and sum the `summing` columns.

    All rows with the same value stream through one task, so heavily skewed input should be pre-aggregated.
    """
    keys = grain_keys(grains)
    output_template = rows.groupBy(*keys).agg(
        lit("").alias("grain"), count("*").alias(name), *sum_columns(*summing)
    )
    schema = output_template.schema.toNullable()

    projected = rows.select(col(counted).alias("_value"), *summing, *keys)
    string_columns = [
        column for column, data_type in projected.dtypes if data_type == "string"
    ]
    presorted = sort_for_compression(
        projected, *dict.fromkeys([*string_columns, *keys, *summing, "_value"])
    )
    partitioned = presorted.repartition("_value").sortWithinPartitions("_value")
    upcast = partitioned.withColumns(
        {column: col(column).cast(schema[column].dataType) for column in summing}
    )
    partial_counts = upcast.mapInArrow(
        _make_distinct_counter(grains, name, summing, to_arrow_schema(schema)), schema
    )
    return partial_counts.groupBy("grain", *keys).agg(*sum_columns(name, *summing))


def _make_distinct_counter(
    grains: Grains, name: str, summing: Sequence[str], schema: pa.Schema
) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that yields partial counts and sums per chunk. Its input must be sorted by value."""
    carry_keys = ["_value", *grain_keys(grains)]
    sum_measures = {column: (column, "sum") for column in summing}

    def aggregate_chunk(
        chunk: pa.Table, keys: Sequence[str], measures: dict[str, tuple[str, str]]
    ) -> pa.Table:
        aggregated = chunk.group_by(list(keys), use_threads=False).aggregate(
            list(measures.values())
        )
        return aggregated.rename_columns(
            {"_".join(measure): column for column, measure in measures.items()}
        )

    def chunk_by_value(batches: Batches) -> Iterator[pa.Table]:
        """Yield chunks with disjoint values. Rows of the trailing value are pre-aggregated and carried over."""
        buffer, new_row_count = [], 0
        for batch in batches:
            buffer.append(pa.Table.from_batches([batch]))
            new_row_count += len(batch)
            if new_row_count >= CHUNK_ROWS:
                chunk = pa.concat_tables(buffer)
                is_last_value = pc.equal(
                    chunk["_value"], chunk["_value"][-1]
                ).fill_null(False)
                if len(completed := chunk.filter(pc.invert(is_last_value))):
                    yield completed
                carry_over = aggregate_chunk(
                    chunk.filter(is_last_value), carry_keys, sum_measures
                )
                buffer = [carry_over.select(chunk.column_names).cast(chunk.schema)]
                new_row_count = 0
        if any(map(len, buffer)):
            yield pa.concat_tables(buffer)

    def count_partition(batches: Batches) -> Batches:
        for chunk in chunk_by_value(batches):
            for grain, keys in grains.items():
                counts = aggregate_chunk(
                    chunk, keys, {name: ("_value", "count_distinct"), **sum_measures}
                )
                counts = counts.append_column("grain", pa.repeat(grain, len(counts)))
                padded = pa.concat_tables(
                    [schema.empty_table(), counts], promote_options="permissive"
                )
                yield from padded.cast(schema).to_batches()

    return count_partition
