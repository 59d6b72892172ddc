"""Bit packing for fixed-width unsigned integers, stored contiguously, least significant bit first.

Eight values of ``bit_width`` bits occupy ``bit_width`` bytes, so packing and unpacking both operate
on eight strided lanes.
"""

import numpy as np

MAX_BITS = 32


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack the values into ``ceil(len(values) * bit_width / 8)`` bytes."""
    if not 1 <= bit_width <= MAX_BITS or int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"The values do not fit in {bit_width} bits.")
    lanes = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = lanes[:, lane].astype("<u8") << np.uint64(shift)
        lane_bytes = shifted.view(np.uint8).reshape(-1, 8)
        for byte in range((shift + bit_width + 7) // 8):
            packed[:, first_byte + byte] |= lane_bytes[:, byte]
    return packed.tobytes()[: (len(values) * bit_width + 7) // 8]


def unpack_bits(packed: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)``, reading only the bytes around that range."""
    if not 0 <= start <= stop or stop * bit_width > 8 * len(packed):
        raise ValueError(
            f"Values {start} to {stop} are not all in these {len(packed)} bytes."
        )
    first_group = start // 8
    n_groups = stop // 8 - start // 8 + 1
    data = np.frombuffer(packed, np.uint8)[
        first_group * bit_width : (first_group + n_groups) * bit_width
    ]
    data = np.pad(data, (0, n_groups * bit_width + 8 - len(data)))
    lanes = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        strided_view = np.ndarray(n_groups, "<u8", data, first_byte, (bit_width,))
        lanes[:, lane] = (strided_view >> np.uint64(shift)) & np.uint64(
            (1 << bit_width) - 1
        )
    return lanes.ravel()[start % 8 :][: stop - start]
