"""Writing source rows as single Parquet files, the way files land in a source folder."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from flightmart.sources.schemas import SOURCE_SCHEMAS


def _arrow_type(dtype):
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    if isinstance(dtype, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dtype, T.DateType):
        return pa.date32()
    raise TypeError(dtype)


def write_rows(folder, table, rows, file_name=None):
    schema = SOURCE_SCHEMAS[table]
    arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    data = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)
    pq.write_table(data, f"{folder}/{file_name or table}.parquet")
