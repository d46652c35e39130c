"""Frame images in every format that the workers can read.

PNG always works, and so do raw pixels, into which ``skyframes.sources.images`` turns JPEG and
other formats. To read those directly, a codec is needed. ``use_codec`` sets the caller's own,
which travels with every job planned afterwards and then also encodes the images that jobs
write. Without one, Pillow reads other formats where the workers have it, and images are
written as PNG, or as JPEG where a job asks for it.
"""

from __future__ import annotations

import io
from typing import Protocol

import numpy as np

from skyframes.pixels import jpeg, png

try:
    from PIL import Image
except ImportError:
    Image = None

# First bytes of JPEG, GIF, BMP, little- and big-endian TIFF, and RIFF (WebP) files.
OTHER_FORMATS = (b"\xff\xd8\xff", b"GIF8", b"BM", b"II*\x00", b"MM\x00*", b"RIFF")
# Raw images begin with this word, height, width and channels, and a line end; then come the pixels as B, G, R.
RAW = b"PIXELS"


class Codec(Protocol):
    """Reads and writes images; must be picklable, as it is sent to the workers."""

    def decode(self, data: bytes) -> np.ndarray | None:
        """``uint8[h, w, c]``, or None for bytes that are no complete image."""

    def encode(self, img: np.ndarray) -> bytes:
        """The bytes of ``uint8[h, w]`` or ``uint8[h, w, c]``."""


_codec: Codec | None = None


def use_codec(codec: Codec | None) -> None:
    """Use ``codec`` for all images that are not PNG, and for writing; None goes back to the default."""
    global _codec
    _codec = codec


def current_codec() -> Codec | None:
    return _codec


def _raw(data: bytes) -> np.ndarray:
    header, _, pixels = data.partition(b"\n")
    img = np.frombuffer(pixels, np.uint8).reshape([int(n) for n in header.split()[1:]])
    return img if img.shape[2] < 3 else img[:, :, [2, 1, 0, *range(3, img.shape[2])]]


def decode(data: bytes | None) -> np.ndarray | None:
    """``uint8[h, w, c]``, or None for bytes that are no complete image or that no codec here reads."""
    if not data:
        return None
    if data.startswith(png.SIGNATURE):
        return png.decode(data)
    if data.startswith(RAW):
        return _raw(data)
    if _codec is not None:
        return _codec.decode(bytes(data))
    if Image is None or not data.startswith(OTHER_FORMATS):
        return None
    try:
        return np.asarray(Image.open(io.BytesIO(data)).convert("RGB"))
    except (OSError, ValueError, SyntaxError):
        return None


def lacks_codec(data: bytes | None) -> bool:
    """Whether the bytes begin like an image of a format that nothing here reads."""
    return bool(data) and _codec is None and Image is None and data.startswith(OTHER_FORMATS)


def encode(img: np.ndarray, smooth: bool = False) -> bytes:
    """The bytes of an image; ``smooth`` ones, such as enlarged frames, take less space if named so."""
    return png.encode(img, smooth=smooth) if _codec is None else _codec.encode(img)


def encode_jpeg(img: np.ndarray) -> bytes:
    """The bytes of an image that must be a JPEG; a codec of the caller decides for itself."""
    return jpeg.encode(img) if _codec is None else _codec.encode(img)
