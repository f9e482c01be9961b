"""Apply vectorized kernels to a text column in small blocks to bound task memory."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 256 * 1024
BLOCK_ROWS = 1024


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield blocks of consecutive UTF-8 texts. Nulls become empty, and texts are never split."""
    block, size = [], 0
    for value in texts.cast(pa.large_binary()):
        block.append(value.as_py() or b"")
        size += len(block[-1])
        if size >= block_bytes or len(block) == BLOCK_ROWS:
            yield block
            block, size = [], 0
    if block:
        yield block


def decode_texts(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting replacement characters for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def map_texts(
    column: str,
    kernel: Callable[[list[bytes]], Sequence],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of texts, returning one SQL ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(block), arrow_type)
            for block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Kernels are pure. The UDF is marked nondeterministic only to stop Catalyst from duplicating
    # the call in downstream filters.
    return apply_kernel.asNondeterministic()(col(column).cast("string"))
