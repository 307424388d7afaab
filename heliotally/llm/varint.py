"""Stream VByte: variable-length integers with separate control bytes (Lemire, Kurz and Rupp 2018).

A 32-bit value takes one to four little-endian data bytes. Each control byte describes four values,
storing each length minus one in two bits, starting from the least significant bits.
"""

import numpy as np

_LENGTHS_BY_CONTROL = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(
    np.uint8
) + 1
# For each control byte, a mask of which of the 16 bytes in its group of four values are stored.
_BYTE_MASK_BY_CONTROL = (np.arange(4) < _LENGTHS_BY_CONTROL[..., None]).reshape(256, 16)
_MASK_BY_LENGTH = np.array([(1 << 8 * length) - 1 for length in range(5)], "<u4")


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, i] << 2 * i for i in range(4))
    byte_mask = _BYTE_MASK_BY_CONTROL.take(control, axis=0)
    return (
        control.tobytes(),
        np.compress(byte_mask.ravel(), groups.view(np.uint8)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first ``count`` values, using length and mask lookup tables to avoid branching."""
    lengths = _LENGTHS_BY_CONTROL.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    words = np.ndarray(len(data), "<u4", data + bytes(3), strides=1)
    return words[starts] & _MASK_BY_LENGTH.take(lengths)
