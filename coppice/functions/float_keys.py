"""Order-preserving integer encoding of 32-bit floats, so value ranges can be counted and bisected exactly."""

import numpy as np

KEY_BITS = 32
_SIGN_BIT = np.uint32(1 << 31)


def to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Encode floats as sortable uint32 keys; -0.0 and 0.0 share a key. ``values`` must not contain NaN."""
    bits = (values.astype(np.float32) + np.float32(0)).view(np.uint32)
    return np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)


def from_sortable_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.asarray(keys).astype(np.uint32)
    return np.where(keys & _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)
