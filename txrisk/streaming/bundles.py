"""Pack many rows into one bundle to amortize the per-row overhead of shuffles and Python calls."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from txrisk.schemas import BINARY, BOOLEAN, DOUBLE, LONG, STRING, build_schema

# Maps each column type to its serialized type. All other types are serialized as JSON.
FLAT_TYPES = {
    BOOLEAN: LONG,
    IntegerType(): LONG,
    LONG: LONG,
    DOUBLE: DOUBLE,
    STRING: BINARY,
    BINARY: BINARY,
}
MAX_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


class BundleCodec:
    """Encodes rows of a schema as bundles: one array per non-numeric column and one matrix for all numeric columns.

    The matrix is serialized as bytes with a separate null mask, because pandas would convert a long column containing
    nulls to floats and lose precision.
    """

    def __init__(self, schema: StructType):
        self._schema = schema
        self.flat_schema = build_schema(
            **{field.name: FLAT_TYPES.get(field.dataType, BINARY) for field in schema}
        )
        self._arrow_schema = to_arrow_schema(self.flat_schema)
        self._texts = [
            field.name for field in self.flat_schema if field.dataType == BINARY
        ]
        self._numbers = [name for name in schema.names if name not in self._texts]
        self.bundle_schema = build_schema(
            numbers=BINARY,
            nulls=BINARY,
            **{f"text_{index}": ArrayType(BINARY) for index in range(len(self._texts))},
        )

    def flat_columns(self) -> list[Column]:
        """Return expressions that encode each column as its ``flat_schema`` type."""

        def encode_field(field: StructField) -> Column:
            value = col(field.name)
            if field.dataType not in FLAT_TYPES:
                value = when(value.isNotNull(), to_json(struct(value)))
            return value.cast(self.flat_schema[field.name].dataType).alias(field.name)

        return list(map(encode_field, self._schema))

    def restored(self, flat_row: Column) -> Column:
        """Decode a ``flat_schema`` struct back to its original types."""

        def decode_field(field: StructField) -> Column:
            value = flat_row[field.name]
            if field.dataType in FLAT_TYPES:
                return value.cast(field.dataType)
            return from_json(
                value.cast(STRING), StructType([field]), MAX_STRING_OPTIONS
            )[field.name]

        return struct(
            *(decode_field(field).alias(field.name) for field in self._schema)
        )

    def pack(self, batch: pa.RecordBatch, start_offsets: np.ndarray) -> list[pa.Array]:
        """Pack flat rows into ``bundle_schema`` columns, starting a new bundle at each of ``start_offsets``."""
        row_offsets = np.append(start_offsets, len(batch))
        numeric_matrix = np.column_stack(
            [
                batch[name].fill_null(0).to_numpy().view(np.int64)
                for name in self._numbers
            ]
        )
        null_mask = np.column_stack(
            [
                batch[name].is_null().to_numpy(zero_copy_only=False)
                for name in self._numbers
            ]
        )
        text_arrays = (
            pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), batch[name])
            for name in self._texts
        )
        return [
            _matrix_to_binary_array(numeric_matrix, row_offsets),
            _matrix_to_binary_array(null_mask, row_offsets),
            *text_arrays,
        ]

    def unpack(self, bundles: pd.DataFrame) -> pa.RecordBatch:
        """Unpack bundles into a record batch of flat rows."""
        numeric_matrix, null_mask, *text_arrays = (
            bundles[name].to_numpy() for name in self.bundle_schema.names
        )
        numeric_matrix = np.frombuffer(b"".join(numeric_matrix), np.int64).reshape(
            -1, len(self._numbers)
        )
        null_mask = np.frombuffer(b"".join(null_mask), bool).reshape(
            numeric_matrix.shape
        )
        columns = {
            name: pa.array(np.concatenate(chunks), pa.binary())
            for name, chunks in zip(self._texts, text_arrays, strict=True)
        }
        for name, values, is_null in zip(
            self._numbers, numeric_matrix.T, null_mask.T, strict=True
        ):
            columns[name] = pa.array(values, mask=is_null).view(
                self._arrow_schema.field(name).type
            )
        return self.rows(columns)

    def rows(self, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        """Build a record batch of flat rows from ``columns``, filling missing columns with nulls."""
        num_rows = len(next(iter(columns.values())))
        arrays = [
            (
                columns[field.name]
                if field.name in columns
                else pa.nulls(num_rows, field.type)
            )
            for field in self._arrow_schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow_schema)


def _matrix_to_binary_array(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(row_offsets * matrix[0].nbytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, byte_offsets, pa.py_buffer(matrix.tobytes())],
    )
