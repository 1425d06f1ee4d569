"""Run this package's Python code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartwheel.llm.arrays import split_by_bytes
from cartwheel.sources.files import FileSystem
from cartwheel.sources.scratch import application_folder

# Vectorized text processing needs about 50 bytes of working memory per input byte, so limit the size of each slice.
_SLICE_BYTES = 2**20

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from a `--py-files` archive that Spark has already distributed.
        if sc.applicationId not in _shipped_app_ids and package_dir.is_dir():
            fs = FileSystem(spark)
            zip_path = f"{application_folder(spark)}/{package_dir.name}-code.zip"
            fs.publish(zip_path, _zip_package(package_dir))
            sc.addPyFile(fs.uri(zip_path))
            _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_text_fields(
    df: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Mapping[str, Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to arrays of texts, without a shuffle.

    Existing columns with the same names are replaced. Only the text column is sent to the Python worker.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for values in map(compute, split_by_bytes(texts, _SLICE_BYTES)):
                columns = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it otherwise stops Catalyst from re-evaluating it for filters on its result.
    compute_udf = arrow_udf(compute_in_slices, schema).asNondeterministic()
    struct_column = schema.names[0]
    computed_df = df.withColumn(struct_column, compute_udf(sanitize_text(text_column)))
    return computed_df.withColumns(
        {name: col(struct_column)[name] for name in schema.names}
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Sequence]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches. It must yield column mappings that match `schema_ddl`."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(list(to_arrow_type(schema)))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)
