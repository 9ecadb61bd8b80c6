"""The binary format of token files. Reading it requires only NumPy.

A file is a sequence of frames, each containing whole documents. All numbers are little-endian.

    header    magic bytes `TFTK`, then uint32 counts of documents, tokens and data bytes
    table     per document: int64 id, one-byte null flag (1 if the id is null), uint32 token count
    control   two bits per token, least significant first: its number of data bytes minus one
    data      the low one to four bytes of each token's frequency rank
    trailer   one line feed

Lengths are stored separately from the data, as in Stream VByte (Lemire, Kurz and Rupp, 2018). Each control byte gives
the byte positions of four integers, so decoding uses a 256-row lookup table.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillflow.llm.ragged import RaggedArray

MAGIC = b"TFTK"
FRAME_TERMINATOR = "\n"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

_HEADER_FORMAT = "<4sIII"
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# For each control byte, a mask of which of the 16 bytes in its four uint32 values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control bytes and data bytes."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra_bytes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    for bound in (2**8, 2**16, 2**24):
        extra_bytes[: len(numbers)] += numbers >= bound
    control = np.bitwise_or.reduce(
        [extra_bytes[lane::4] << shift for lane, shift in enumerate(_SHIFTS)]
    )
    return control, numbers.view(np.uint8)[_stored_byte_indices(control, len(numbers))]


def decode_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` uint32 values from the output of `encode_numbers`."""
    numbers = np.zeros(count, "<u4")
    numbers.view(np.uint8)[_stored_byte_indices(control, count)] = data
    return numbers


@dataclass(frozen=True)
class Frame:
    """A block of consecutive documents: their `DOCUMENT_DTYPE` records and encoded token ranks."""

    documents: np.ndarray
    control: np.ndarray
    data: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the frame."""
        return int(self.documents["n_tokens"].sum())

    def ranks(self) -> RaggedArray:
        """Decode the token ranks of each document."""
        return RaggedArray.of(
            decode_numbers(self.control, self.data, self.n_tokens),
            self.documents["n_tokens"],
        )

    def to_bytes(self) -> bytes:
        """Serialize the frame without its terminator."""
        header = struct.pack(
            _HEADER_FORMAT, MAGIC, len(self.documents), self.n_tokens, len(self.data)
        )
        return b"".join(
            [
                header,
                self.documents.tobytes(),
                self.control.tobytes(),
                self.data.tobytes(),
            ]
        )


def read_frames(content: bytes | memoryview) -> Iterator[Frame]:
    """Yield a file's frames as zero-copy views. Raise an error on a corrupt header or truncated file."""
    offset = 0
    while offset < len(content):
        magic, n_documents, n_tokens, n_bytes = struct.unpack_from(
            _HEADER_FORMAT, content, offset
        )
        if magic != MAGIC:
            raise ValueError(f"no token frame starts at byte {offset}")
        offset += struct.calcsize(_HEADER_FORMAT)
        sections = []
        for dtype, count in (
            (DOCUMENT_DTYPE, n_documents),
            (np.uint8, -(-n_tokens // 4)),
            (np.uint8, n_bytes),
        ):
            sections.append(np.frombuffer(content, dtype, count, offset))
            offset += sections[-1].nbytes
        offset += len(FRAME_TERMINATOR)
        yield Frame(*sections)
