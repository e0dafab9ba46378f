"""Binary file format for a shard of token ids. All numbers are little-endian.

====================  ===========================================================================
header (16 bytes)     ``RMTK``, version (16 bits), bytes per token id (16), token count (64)
token ids             all documents concatenated, unsigned, suitable for memory mapping
boundaries            Elias-Fano list of document start offsets, plus the final end offset
first document id     signed, 64 bits
document ids          Elias-Fano list of deltas from the first id; nulls sort last, not stored
====================  ===========================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from rookmill.llm.elias_fano import EliasFano

MAGIC, VERSION = b"RMTK", 1
HEADER_FORMAT = "<4sHHQ"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)


def write_shard(
    stream, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Write documents already sorted by id, with ``offsets`` delimiting their ``token_ids``."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    non_null_ids = doc_ids.drop_null().to_numpy().astype("<i8").view("<u8")
    first_doc_id = non_null_ids[:1] if len(non_null_ids) else np.zeros(1, "<u8")
    stream.write(struct.pack(HEADER_FORMAT, MAGIC, VERSION, width, len(token_ids)))
    stream.write(token_ids.astype(f"<u{width}").view(np.uint8))
    stream.write(EliasFano.encode(offsets).to_bytes())
    stream.write(first_doc_id.tobytes())
    stream.write(EliasFano.encode(non_null_ids - first_doc_id).to_bytes())


class ShardReader:
    """Random-access reader for an open shard; only document boundaries and ids are held in memory."""

    def __init__(self, stream):
        magic, version, self._width, num_tokens = struct.unpack(
            HEADER_FORMAT, stream.read(HEADER_BYTES)
        )
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError("not a file of token ids")
        self._stream = stream
        stream.seek(HEADER_BYTES + self._width * num_tokens)
        self.boundaries = EliasFano.read(stream)
        self._first_doc_id = np.frombuffer(stream.read(8), "<u8")
        self._doc_ids = EliasFano.read(stream)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.token_ids(index, index + 1)[0]

    def token_ids(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of documents ``[start, stop)`` and their shard offsets."""
        offsets = self.boundaries.between(start, stop + 1).astype(np.int64)
        self._stream.seek(HEADER_BYTES + self._width * int(offsets[0]))
        data = self._stream.read(self._width * int(offsets[-1] - offsets[0]))
        return np.frombuffer(data, f"<u{self._width}"), offsets

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        num_non_null = len(self._doc_ids)
        non_null_ids = (
            self._doc_ids.between(min(start, num_non_null), min(stop, num_non_null))
            + self._first_doc_id
        )
        nulls = pa.nulls(stop - start - len(non_null_ids), pa.int64())
        return pa.concat_arrays([pa.array(non_null_ids.view("<i8")), nulls])
