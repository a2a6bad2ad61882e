"""Keyed aggregations defined by an initial state and a step function, applied in arrival order.

Prefer built-in aggregates where they can express the result. Use a fold when each record's effect
depends on all preceding records.

Spark shuffles and sorts the records, spilling if necessary, and Python processes one Arrow batch at
a time. Memory usage is therefore independent of the number of records per key.
"""

import dataclasses
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tallyline.schemas import POSITION_COLUMNS
from tallyline.storage import materialise

# Internal columns, prefixed to avoid collisions with key columns.
_KEY = "_key"
_ORDER_COLUMNS = ("_partition", "_offset")
_LAST_OFFSET = "_last_offset"
# An array holding one state, or empty for step rows. Null structs are slow to transfer to Python.
_STATE = "_state"
_STATES_PER_BATCH = 1000


@dataclass(frozen=True)
class KeyedFold:
    """An order-dependent aggregation that runs unchanged in batch and streaming jobs.

    Attributes:
        key: Key columns by output name. Records with a null in any key column are skipped.
        inputs: Columns passed to ``step`` for each record, after the state.
        state_schema: The state's fields as Spark DDL. These are the result's non-key columns.
        start: Factory for the initial state, a dataclass instance with those fields.
        step: Takes the state and one record's inputs and returns the next state. It may mutate
            the state in place.
        where: Filter condition for the records to include.
        observe: Named metrics, computed over all records before ``where`` is applied.
        merge: Combines the states of two consecutive ranges of records. If set, the ranges of a
            hot key are folded in parallel.
        condense: Pre-aggregates a batch of filtered records into fewer with the same effect.
            When states cannot be merged, this moves a hot key's work ahead of the steps, which
            must run sequentially. A pre-aggregated record takes the position of its first source
            record. In streaming it also needs the offset of the last one, as ``last_offset``.
    """

    key: Mapping[str, Column]
    inputs: Sequence[Column]
    state_schema: str
    start: Callable[[], Any]
    step: Callable[..., Any]
    where: Column | None = None
    observe: Mapping[str, Column] = field(default_factory=dict)
    merge: Callable[[Any, Any], Any] | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None

    def run(
        self, records_df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Return the final state per key, reporting the ``observe`` metrics to ``observation``."""
        steps_df = self.steps(self.admit(records_df, observation))
        # Range partitioning takes an extra pass, so materialise to avoid decoding and observing twice.
        return self.advance(
            materialise(steps_df, "fold-steps") if self.merge else steps_df
        )

    def admit(
        self, records_df: DataFrame, observation: Observation | str | None = None
    ) -> DataFrame:
        """Attach the metrics, then apply ``where`` and drop null keys. Supports streaming."""
        if self.observe and observation is not None:
            metrics = (column.alias(name) for name, column in self.observe.items())
            records_df = records_df.observe(observation, *metrics)
        if self.where is not None:
            records_df = records_df.where(self.where)
        for column in self.key.values():
            records_df = records_df.where(column.isNotNull())
        return records_df

    def steps(self, filtered_df: DataFrame) -> DataFrame:
        """Return the key, position and inputs of each step for a batch of filtered records."""
        records_df = self.condense(filtered_df) if self.condense else filtered_df
        order_cols = (
            F.col(name).alias(alias)
            for name, alias in zip(POSITION_COLUMNS, _ORDER_COLUMNS)
        )
        input_cols = (
            column.alias(f"_input_{index}") for index, column in enumerate(self.inputs)
        )
        offset_name = "last_offset" if self.condense else "record_offset"
        end_cols = (
            [F.col(offset_name).alias(_LAST_OFFSET)]
            if offset_name in records_df.columns
            else []
        )
        return records_df.select(
            *self._key_columns(), *order_cols, *end_cols, *input_cols
        )

    @staticmethod
    def spans(steps_df: DataFrame) -> DataFrame:
        """Return the ``partition_no``, ``first_offset`` and ``last_offset`` each step covers."""
        if _LAST_OFFSET not in steps_df.columns:
            raise ValueError(
                "In a stream, a fold's condense must give each record a last_offset."
            )
        offset_ranges_df = steps_df.select(*_ORDER_COLUMNS, _LAST_OFFSET)
        return offset_ranges_df.toDF("partition_no", "first_offset", "last_offset")

    def result_schema(self, records_df: DataFrame) -> StructType:
        """Return the output schema: the key columns followed by the state columns."""
        key_schema = records_df.select(*self._key_columns()).schema
        return StructType([*key_schema, *StructType.fromDDL(self.state_schema)])

    def advance(
        self, steps_df: DataFrame, states_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``steps_df``, resuming from any previous results in ``states_df``."""
        state_type = StructType.fromDDL(self.state_schema)
        key = F.struct(*self.key)
        empty_state = F.array().cast(ArrayType(state_type))
        df = steps_df.withColumns({_KEY: key, _STATE: empty_state}).drop(
            *self.key, _LAST_OFFSET
        )
        if self.merge:
            # Range partitioning by (key, position) splits a hot key into evenly sized ranges.
            df = self._fold(df.repartitionByRange(_KEY, *_ORDER_COLUMNS))
        if states_df is not None:
            # A previous state has a null position, so it sorts before the key's records.
            state = F.array(F.struct(*state_type.names))
            previous_states_df = states_df.select(key.alias(_KEY), state.alias(_STATE))
            df = df.unionByName(previous_states_df, allowMissingColumns=True)
        return self._fold(df.repartition(_KEY)).select(f"{_KEY}.*", F.inline(_STATE))

    def _key_columns(self) -> list[Column]:
        return [column.alias(name) for name, column in self.key.items()]

    def _fold(self, df: DataFrame) -> DataFrame:
        """Reduce each key's rows within a task to one state, at the position of the last row."""
        output_cols = [_KEY, *_ORDER_COLUMNS, _STATE]
        input_cols = [name for name in df.columns if name not in output_cols]
        # Spark sorts much faster on a leading numeric column than on a struct.
        hashed_df = df.withColumn("_hash", F.xxhash64(_KEY))
        sorted_df = hashed_df.sortWithinPartitions("_hash", _KEY, *_ORDER_COLUMNS)
        schema = df.select(*output_cols).schema
        state_names = schema[_STATE].dataType.elementType.names
        runner = _FoldRunner(
            self.start, self.step, self.merge, state_names, to_arrow_type(schema)
        )
        return sorted_df.select(*output_cols, *input_cols).mapInArrow(
            runner.fold_batches, schema
        )


@dataclass(frozen=True)
class _FoldRunner:
    """The executor-side part of a fold.

    Consumes sorted rows of ``(key, partition, offset, state, *inputs)``. A row with a non-empty
    state is a precomputed result; any other row is a step.
    """

    start: Callable[[], Any]
    step: Callable[..., Any]
    merge: Callable[[Any, Any], Any] | None
    state_names: Sequence[str]
    result_type: pa.StructType

    def fold_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one ``(key, partition, offset, state)`` row per key."""
        rows = (row for batch in batches for row in _to_python_rows(batch))
        results = (
            self._fold_key(key_rows) for _, key_rows in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(results, _STATES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, self.result_type))

    def _fold_key(self, rows: Iterable[tuple]) -> tuple:
        state = self.start()
        for index, (key, partition, offset, saved_states, *inputs) in enumerate(rows):
            if saved_states:
                restored_state = dataclasses.replace(self.start(), **saved_states[0])
                state = self.merge(state, restored_state) if index else restored_state
            else:
                state = self.step(state, *inputs)
        return (
            key,
            partition,
            offset,
            [{name: getattr(state, name) for name in self.state_names}],
        )


def _to_python_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Convert a batch to Python rows, with the key struct in the first column as a tuple."""
    key_column, *other_columns = batch.columns
    keys = zip(*map(_to_python_values, key_column.flatten()))
    return zip(keys, *map(_to_python_values, other_columns))


def _to_python_values(column: pa.Array) -> list:
    """Return ``column.to_pylist()``, using the much faster NumPy conversion where lossless."""
    arrow_type = column.type
    if column.null_count:
        non_nulls = iter(_to_python_values(column.drop_null()))
        return [
            next(non_nulls) if valid else None
            for valid in _to_python_values(column.is_valid())
        ]
    if pa.types.is_list(arrow_type):
        items = _to_python_values(column.values)
        return [
            items[start:end]
            for start, end in pairwise(_to_python_values(column.offsets))
        ]
    if (
        pa.types.is_nested(arrow_type)
        or pa.types.is_temporal(arrow_type)
        or pa.types.is_null(arrow_type)
    ):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
