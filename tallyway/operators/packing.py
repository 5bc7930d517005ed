"""Serialize variable-length arrays into a single binary value that Spark can store and shuffle."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tallyway.session import register_module_by_value

register_module_by_value(__name__)


def pack_arrays(
    arrays: Mapping[str, np.ndarray], compression: str | None = None
) -> pa.Buffer:
    table = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue()


def unpack_arrays(buffer: pa.Buffer) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
