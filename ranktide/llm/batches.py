"""Helpers for applying Python functions to DataFrame rows in small Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of rows whose inputs and results are held as Python objects at once.
MAX_BATCH_ROWS = 256

# The JVM and the Python worker each hold several off-heap copies of a batch. At Spark's default
# of 64 MB, that adds up to a few hundred megabytes per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., tuple],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the ``output_ddl`` columns computed by ``func`` and remove the ``drop`` columns.

    ``func`` is called with each row's ``input_cols``. Strings are passed as UTF-8 bytes (empty for
    null) and numeric arrays as numpy arrays. Output columns overwrite columns of the same name.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, BATCH_BYTES))
    new_fields = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    input_indices = [df.columns.index(name) for name in input_cols]
    all_fields = [*df.schema, *new_fields]
    output_indices = {
        field.name.lower(): i
        for i, field in enumerate(all_fields)
        if i >= len(df.columns) or field.name not in drop
    }
    schema = StructType([all_fields[i] for i in output_indices.values()])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MAX_BATCH_ROWS):
            results = map(
                func, *(_to_python_values(batch.column(i)) for i in input_indices)
            )
            columns = [*batch.columns, *map(pa.array, zip(*results), arrow_types)]
            yield pa.record_batch(
                [columns[i] for i in output_indices.values()], names=schema.names
            )

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(
        process_batches, schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty batches of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a fixed-size ``model`` so that each Python worker loads it only once."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, wrapped: object) -> None:
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _to_python_values(column: pa.Array) -> list:
    if column.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
        pa.null(),
    ):
        return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return [
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        ]
    return column.to_pylist()
