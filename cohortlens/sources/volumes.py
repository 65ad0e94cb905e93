"""NIfTI-1 volume files to header and sparse voxel tables, and back.

Reading lists the files with Spark's ``binaryFile`` source and parses each
one in an Arrow task (``mapInArrow``): gzip, the 348-byte header, then the
voxel block, of which only nonzero voxels are emitted. Files are spread over
tasks, so many volumes are read in parallel; a file that is missing or fails
to parse yields a header row with an error instead of failing the job.
"""

from __future__ import annotations

import gzip
import re
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_SIZE = 348
DATA_OFFSET = 352
# NIfTI datatype codes and the NumPy types they store
NIFTI_TYPES = {2: np.uint8, 4: np.int16, 8: np.int32, 16: np.float32, 64: np.float64, 256: np.int8, 512: np.uint16, 768: np.uint32}

#: Rows of files have a path, rows of voxels have none.
PARSED = {
    "volume_id": pa.int64(), "path": pa.string(), "shape": pa.list_(pa.int32()), "spacing": pa.list_(pa.float64()), "affine": pa.list_(pa.float64()),
    "error": pa.string(), "i": pa.int32(), "j": pa.int32(), "k": pa.int32(), "value": pa.float64(),
}
PARSED_SCHEMA = (
    "volume_id long, path string, shape array<int>, spacing array<double>, affine array<double>, error string, "
    "i int, j int, k int, value double"
)
#: Voxels sent on at a time, and bytes compressed at a time.
VOXELS_PER_BATCH, BLOCK = 1_000_000, 1 << 18
EMPTY_BLOCK = bytes(BLOCK)
PACKED_EMPTY_BLOCK = gzip.compress(EMPTY_BLOCK, mtime=0)


def compressed(raw: bytes) -> bytes:
    """``raw`` as gzip members of one block each, which readers join. Most blocks
    of a mask are empty and need no compressing of their own."""
    blocks = (raw[at : at + BLOCK] for at in range(0, len(raw), BLOCK))
    return b"".join(PACKED_EMPTY_BLOCK if b == EMPTY_BLOCK else gzip.compress(b, compresslevel=1) for b in blocks)


def encode_nifti(data: np.ndarray, affine: np.ndarray, spacing: np.ndarray) -> bytes:
    """A gzip-compressed single-file NIfTI-1 image of a 3-D array."""
    code = {np.dtype(np.uint8): 2, np.dtype(np.int16): 4, np.dtype(np.int32): 8, np.dtype(np.float32): 16, np.dtype(np.float64): 64}[data.dtype]
    hdr = bytearray(DATA_OFFSET)
    struct.pack_into("<i", hdr, 0, HEADER_SIZE)
    dims = [3, *data.shape, 1, 1, 1, 1]
    struct.pack_into("<8h", hdr, 40, *dims)
    struct.pack_into("<hh", hdr, 70, code, data.dtype.itemsize * 8)
    struct.pack_into("<8f", hdr, 76, 1.0, *[float(s) for s in spacing], 0.0, 0.0, 0.0, 0.0)
    struct.pack_into("<f", hdr, 108, float(DATA_OFFSET))
    struct.pack_into("<ff", hdr, 112, 1.0, 0.0)
    struct.pack_into("<hh", hdr, 252, 0, 2)
    a = np.asarray(affine, dtype=float).reshape(4, 4)
    for r, off in enumerate((280, 296, 312)):
        struct.pack_into("<4f", hdr, off, *[float(x) for x in a[r]])
    hdr[344:348] = b"n+1\x00"
    body = np.asarray(data).astype(data.dtype.newbyteorder("<"), copy=False).tobytes(order="F")
    return compressed(bytes(hdr)) + compressed(body)


def _quaternion_affine(values: tuple[float, ...], pix: tuple[float, ...]) -> np.ndarray:
    """The affine of a rotation (the last three parts of a unit quaternion) and
    an offset; a negative ``pix[0]`` flips the third axis."""
    b, c, d, *offset = values
    a = max(0.0, 1.0 - b * b - c * c - d * d) ** 0.5
    # Rotating by a unit quaternion: identity + 2 a K + 2 K^2, K the cross product.
    k = np.array([[0, -d, c], [d, 0, -b], [-c, b, 0]], dtype=float)
    affine = np.eye(4)
    affine[:3, :3] = (np.eye(3) + 2 * a * k + 2 * k @ k) * [pix[1], pix[2], pix[3] * (-1 if pix[0] < 0 else 1)]
    affine[:3, 3] = offset
    return affine


def decode_nifti(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(data, affine, spacing)`` of a (possibly gzip-compressed) NIfTI-1
    file; raises ValueError on anything it cannot read."""
    if raw[:2] == b"\x1f\x8b":
        raw = gzip.decompress(raw)
    if len(raw) < HEADER_SIZE:
        raise ValueError("file shorter than a NIfTI header")
    endian = "<" if struct.unpack_from("<i", raw, 0)[0] == HEADER_SIZE else ">"
    if struct.unpack_from(endian + "i", raw, 0)[0] != HEADER_SIZE:
        raise ValueError("not a NIfTI-1 file")
    dims = struct.unpack_from(endian + "8h", raw, 40)
    nd = dims[0]
    if nd < 3:
        raise ValueError(f"expected a 3-D volume, got {nd} dimensions")
    shape = tuple(int(d) for d in dims[1:4])
    code = struct.unpack_from(endian + "h", raw, 70)[0]
    if code not in NIFTI_TYPES:
        raise ValueError(f"unsupported datatype {code}")
    pix = struct.unpack_from(endian + "8f", raw, 76)
    offset = int(struct.unpack_from(endian + "f", raw, 108)[0]) or DATA_OFFSET
    slope, inter = struct.unpack_from(endian + "ff", raw, 112)
    qform, sform = struct.unpack_from(endian + "2h", raw, 252)
    if sform > 0:
        rows = [struct.unpack_from(endian + "4f", raw, off) for off in (280, 296, 312)]
        affine = np.array([*rows, (0.0, 0.0, 0.0, 1.0)], dtype=float)
    elif qform > 0:
        affine = _quaternion_affine(struct.unpack_from(endian + "6f", raw, 256), pix)
    else:
        affine = np.diag([pix[1], pix[2], pix[3], 1.0])
    dtype = np.dtype(NIFTI_TYPES[code]).newbyteorder(endian)
    count = shape[0] * shape[1] * shape[2]
    if len(raw) < offset + count * dtype.itemsize:
        raise ValueError("truncated voxel data")
    data = np.frombuffer(raw, dtype=dtype, count=count, offset=offset).reshape(shape, order="F")
    if slope not in (0.0, 1.0) or inter != 0.0:
        data = data * (slope or 1.0) + inter
    return data, affine, np.array(pix[1:4], dtype=float)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(n: int, **columns: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in PARSED.items()], names=[*PARSED])

    for batch in batches:
        for volume, path, content in zip(*(batch.column(c) for c in ("volume_id", "path", "content"))):
            own = {"volume_id": [volume.as_py()], "path": [path.as_py()]}
            try:
                data, affine, spacing = decode_nifti(content.as_py())
            except Exception as exc:  # unreadable file: report it as data
                yield rows(1, **own, error=[f"{type(exc).__name__}: {exc}"])
                continue
            yield rows(1, **own, shape=[data.shape], spacing=[spacing], affine=[affine.ravel()])
            # In the order of the file, where the first index runs fastest.
            flat = data.ravel(order="F")
            found = np.flatnonzero(flat != 0)
            for start in range(0, len(found), VOXELS_PER_BATCH):
                at = found[start : start + VOXELS_PER_BATCH]
                i, j, k = (x.astype("int32") for x in np.unravel_index(at, data.shape, order="F"))
                yield rows(len(at), volume_id=np.full(len(at), volume.as_py()), i=i, j=j, k=k, value=flat[at].astype("float64"))


def read_volume_files(spark: SparkSession, listing: DataFrame, root: str, suffix: str = ".nii.gz") -> tuple[DataFrame, DataFrame]:
    """Header and voxel tables of every listed ``*.nii.gz`` path below
    ``root``. Headers: ``volume_id, path, shape, spacing, affine, error``;
    voxels: ``volume_id, i, j, k, value``. ``volume_id`` is a hash of the
    path, stable across runs. Listed files that are absent get the error
    ``missing file``."""
    wanted = listing.where(F.col("path").endswith(suffix)).select("path").distinct()
    root = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(root)
        .select(F.col("path").alias("full_path"), "content")
    )
    # binaryFile reports absolute URIs; key them by the path below the root
    rel = F.regexp_replace("full_path", r"^.*?" + re.escape(root.split(":", 1)[-1]) + "/", "")
    vid = F.xxhash64("path")
    files = files.select(rel.alias("path"), "content").join(wanted, "path", "left_semi").select(vid.alias("volume_id"), "path", "content")
    parsed = files.mapInArrow(_parse_files, PARSED_SCHEMA)
    from cohortlens.session import cut_lineage

    parsed = cut_lineage(parsed)
    headers = parsed.where(F.col("path").isNotNull()).select("volume_id", "path", "shape", "spacing", "affine", "error")
    missing = wanted.join(headers.select("path"), "path", "left_anti").select(
        vid.alias("volume_id"),
        "path",
        F.lit(None).cast("array<int>").alias("shape"),
        F.lit(None).cast("array<double>").alias("spacing"),
        F.lit(None).cast("array<double>").alias("affine"),
        F.lit("missing file").alias("error"),
    )
    voxels = parsed.where(F.col("path").isNull()).select("volume_id", "i", "j", "k", "value")
    return headers.unionByName(missing), voxels


def write_volume_files(headers: DataFrame, voxels: DataFrame, root: str) -> DataFrame:
    """Write each readable volume of a header table as a NIfTI file at
    ``<root>/<path>``, on any storage that tasks can reach, densifying its sparse voxels in one task per volume.
    Returns ``(volume_id, path, written)``."""
    root = root.rstrip("/")
    # only volumes with a complete geometry can be written
    complete = (
        F.col("volume_id").isNotNull()
        & F.col("error").isNull()
        & (F.size("shape") == 3)
        & (F.size("spacing") == 3)
        & (F.size("affine") == 16)
        & F.forall("shape", lambda d: d > 0)
    )
    meta = headers.where(complete).select("volume_id", "path", "shape", "spacing", "affine")
    rows = voxels.select("volume_id", "i", "j", "k", F.col("value").cast("int")).where("value is not null")

    def write(header: pa.Table, own: pa.Table) -> pa.Table:
        result = {"volume_id": pa.int64(), "path": pa.string(), "written": pa.bool_()}
        if not header.num_rows:
            return pa.schema(result).empty_table()
        first = header.slice(0, 1).to_pylist()[0]
        shape = first["shape"]
        at, value = [own[c].to_numpy() for c in "ijk"], own["value"].to_numpy()
        inside = np.logical_and.reduce([(x >= 0) & (x < n) for x, n in zip(at, shape)])
        at, value = tuple(x[inside].astype("int64") for x in at), value[inside]
        least, most = (value.min(), value.max()) if len(value) else (0, 0)
        narrowest = next(t for t in (np.uint8, np.int16, np.int32) if np.iinfo(t).min <= least and most <= np.iinfo(t).max)
        data = np.zeros(shape, dtype=narrowest, order="F")
        data[at] = value
        store, target = fs.FileSystem.from_uri(f"{root}/{first['path']}")
        store.create_dir(target.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(target, compression=None) as out:
            out.write(encode_nifti(data, np.asarray(first["affine"]), np.asarray(first["spacing"])))
        return pa.table([[first["volume_id"]], [first["path"]], [True]], schema=pa.schema(result))

    # The header goes to its volume's task once, not with every voxel.
    return meta.groupBy("volume_id").cogroup(rows.groupBy("volume_id")).applyInArrow(write, "volume_id long, path string, written boolean")
