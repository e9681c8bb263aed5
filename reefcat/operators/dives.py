"""Folders ("dives"): content fingerprints, canonical copies, dates, cameras and slate chains.

A dive is the folder that holds a frame. Copies of a folder (full backups, partial picks) hold the same
frames; a *fingerprint* recognises them, and one *canonical* copy per fingerprint is curated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.functions.paths import fingerprint_line
from reefcat.operators.common import camera_ids, canonical_paths, ship_to_executors, update_join
from reefcat.session import work_root

ship_to_executors(__name__)

# ---------------------------------------------------------------------------------------------
# Fingerprints
# ---------------------------------------------------------------------------------------------


# Folder text is handed between stages in pieces of this size; a folder run inside one partition is
# kept in memory up to the buffer size, beyond which it is handed on as pieces too.
PIECE_BYTES = 4 << 20
BUFFER_BYTES = 64 << 20

_SLICE_SCHEMA = "dive string, checksum string, final boolean, pid int, piece int, data binary"


def _hash_slices(piece_bytes: int, buffer_bytes: int):
    """First stage, over partitions sorted by (dive, line): hash the folders a partition holds whole.

    A folder that starts the partition, ends it, or outgrows ``buffer_bytes`` may continue in a
    neighbouring partition or be too long to keep; its text is emitted as numbered pieces
    (``final`` false) for :func:`_hash_pieces`. Other folders get their checksum here (``final``
    true; null when no frame has a checksum). Null lines are skipped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        pid = None
        current = None
        first_run = True
        streaming = False
        parts: list[bytes] = []
        size = 0
        piece = 0

        def emit_pieces(dive, flush: bool):
            nonlocal parts, size, piece
            data = b"".join(parts)
            while len(data) >= piece_bytes or (flush and (data or piece == 0)):
                rows.append((dive, None, False, pid, piece, data[:piece_bytes]))
                data = data[piece_bytes:]
                piece += 1
                if not data:
                    break
            parts, size = ([data], len(data)) if data else ([], 0)

        def close_run(dive, last: bool):
            if streaming or last:
                emit_pieces(dive, flush=True)
            else:
                rows.append((dive, hashlib.md5(b"".join(parts)).hexdigest() if size else None, True, pid, 0, None))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if pid is None:
                pid = batch.column(2)[0].as_py()
            dives, lines = batch.column(0), batch.column(1)
            if n > 1:
                change = pc.not_equal(dives.slice(1), dives.slice(0, n - 1))
                starts = [0] + [i + 1 for i in pc.indices_nonzero(change).to_pylist()]
            else:
                starts = [0]
            for s, e in zip(starts, starts[1:] + [n]):
                dive = dives[s].as_py()
                if dive != current:
                    if current is not None:
                        close_run(current, last=False)
                        first_run = False
                    current, parts, size, piece = dive, [], 0, 0
                    streaming = first_run
                text = "".join(pc.drop_null(lines.slice(s, e - s)).to_pylist()).encode("utf-8")
                if text:
                    parts.append(text)
                    size += len(text)
                if not streaming and size > buffer_bytes:
                    streaming = True
                if streaming and size >= piece_bytes:
                    emit_pieces(dive, flush=False)
            if rows:
                yield _slice_batch(rows)
                rows = []
        if current is not None:
            close_run(current, last=True)
        if rows:
            yield _slice_batch(rows)
    return run


def _slice_batch(rows: list[tuple]) -> pa.RecordBatch:
    dive, checksum, final, pid, piece, data = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(dive, pa.string()), pa.array(checksum, pa.string()), pa.array(final, pa.bool_()),
         pa.array(pid, pa.int32()), pa.array(piece, pa.int32()), pa.array(data, pa.binary())],
        ["dive", "checksum", "final", "pid", "piece", "data"],
    )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Second stage, over pieces sorted by (dive, pid, piece): one MD5 stream per folder."""
    current, digest, seen = None, None, False
    out_dive: list[str] = []
    out_sum: list[str | None] = []
    for batch in batches:
        for dive, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if dive != current:
                if current is not None:
                    out_dive.append(current)
                    out_sum.append(digest.hexdigest() if seen else None)
                current, digest, seen = dive, hashlib.md5(), False
            if data:
                digest.update(data)
                seen = True
        if out_dive:
            yield pa.RecordBatch.from_arrays([pa.array(out_dive, pa.string()), pa.array(out_sum, pa.string())],
                                             ["dive", "checksum"])
            out_dive, out_sum = [], []
    if current is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([current], pa.string()), pa.array([digest.hexdigest() if seen else None], pa.string())],
            ["dive", "checksum"],
        )


def dive_fingerprints(images: DataFrame, piece_bytes: int = PIECE_BYTES, buffer_bytes: int = BUFFER_BYTES,
                      partitions: int | None = None) -> DataFrame:
    """Fingerprint of every folder: MD5 of its sorted ``<basename>:<md5>\\n`` lines.

    Ignored frames count; frames without a checksum do not; a folder with no line gets null. Moving a
    folder keeps its fingerprint, renaming or changing a file changes it.

    Lines sort in UTF-8 byte order. They are range-partitioned by (folder, line), so a folder holding
    a third of all frames is sorted by many tasks, and each task hashes the folders it holds whole.
    MD5 cannot be merged from partial hashes, so only folders at partition edges (at most two per
    partition) and runs longer than ``buffer_bytes`` are handed on, as ordered pieces of their text,
    to a second stage that hashes each such folder as one stream. The first stage is checkpointed so
    both stages see the same partitions.
    """
    spark = images.sparkSession
    work_root(spark)
    lines = images.where(F.col("dive").isNotNull()).select(
        "dive", fingerprint_line("path", "image_md5").alias("line")
    )
    spread = lines.repartitionByRange(partitions, "dive", "line") if partitions \
        else lines.repartitionByRange("dive", "line")
    sliced = (
        spread.sortWithinPartitions("dive", "line")
        .withColumn("__pid", F.spark_partition_id())
        .mapInArrow(_hash_slices(piece_bytes, buffer_bytes), _SLICE_SCHEMA)
        .checkpoint()
    )
    whole = sliced.where("final").select("dive", "checksum")
    pieced = (
        sliced.where(~F.col("final")).select("dive", "data", "pid", "piece")
        .repartition("dive").sortWithinPartitions("dive", "pid", "piece")
        .select("dive", "data")
        .mapInArrow(_hash_pieces, "dive string, checksum string")
    )
    return whole.unionByName(pieced)


DIVE_FINGERPRINTS_SQL = """
SELECT dive,
       md5(string_agg(regexp_extract(path, '[^/]*$') || ':' || image_md5 || chr(10), ''
                      ORDER BY regexp_extract(path, '[^/]*$') || ':' || image_md5 || chr(10))) AS checksum
FROM images
WHERE dive IS NOT NULL
GROUP BY dive
"""


def list_fingerprints(dives: DataFrame) -> DataFrame:
    """Distinct recorded fingerprints of all dives, null included as one value."""
    return dives.select("checksum").distinct()


LIST_FINGERPRINTS_SQL = "SELECT DISTINCT checksum FROM dives"


# ---------------------------------------------------------------------------------------------
# Canonical copies
# ---------------------------------------------------------------------------------------------

_PROPOSAL_COLUMNS = ["path", "checksum", "date", "invalid_image", "multiple_date", "data_path"]


def elect_canonical_dives(dives: DataFrame, canonical: DataFrame, with_copies: bool = False) -> DataFrame:
    """Propose one folder per fingerprint that has no canonical copy yet: the smallest path.

    Folders group by non-null ``checksum``. A group is skipped when its fingerprint is already a
    canonical checksum or any member is already canonical. One aggregation per fingerprint
    (``min_by``), with partial aggregation before the shuffle, instead of a sort per group.
    """
    canon = canonical_paths(canonical).distinct().withColumn("__canon", F.lit(True))
    flagged = dives.where(F.col("checksum").isNotNull()).join(
        canon, dives["path"] == canon["dive"], "left"
    )
    groups = flagged.groupBy("checksum").agg(
        F.min_by(F.struct(*_PROPOSAL_COLUMNS), "path").alias("pick"),
        F.max(F.col("__canon").isNotNull()).alias("__has_canon"),
        F.count(F.lit(1)).cast("int").alias("n_copies"),
    )
    taken = canonical.where(F.col("checksum").isNotNull()).select("checksum").distinct()
    open_groups = groups.where(~F.col("__has_canon")).join(taken, "checksum", "left_anti")
    cols = [F.col(f"pick.{c}").alias(c) for c in _PROPOSAL_COLUMNS]
    if with_copies:
        cols.append(F.col("n_copies"))
    return open_groups.select(*cols)


ELECT_CANONICAL_DIVES_SQL = """
WITH open_groups AS (
  SELECT checksum FROM dives
  WHERE checksum IS NOT NULL
  GROUP BY checksum
  HAVING NOT bool_or(path IN (SELECT path FROM canonical_dives))
     AND checksum NOT IN (SELECT checksum FROM canonical_dives WHERE checksum IS NOT NULL)
)
SELECT path, checksum, date, invalid_image, multiple_date, data_path
FROM dives JOIN open_groups USING (checksum)
QUALIFY row_number() OVER (PARTITION BY checksum ORDER BY path) = 1
"""


def refingerprint_dives(dives: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Dives with ``checksum`` replaced by the current fingerprint of their folder (null if none)."""
    fp = fingerprints.select(F.col("dive").alias("__dive"), F.col("checksum").alias("__fp"))
    joined = dives.join(fp, dives["path"] == fp["__dive"], "left")
    return joined.select(
        *[F.col("__fp").alias("checksum") if c == "checksum" else dives[c] for c in dives.columns]
    )


def consolidation_proposals(images: DataFrame, dives: DataFrame, canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refingerprint every dive from its frames, then propose canonical copies on the result.

    Returns ``(updated_dives, proposals)``; proposals carry ``path, checksum, data_path, n_copies``.
    """
    updated = refingerprint_dives(dives, dive_fingerprints(images))
    proposals = elect_canonical_dives(updated, canonical, with_copies=True).select(
        "path", "checksum", "data_path", "n_copies"
    )
    return updated, proposals


CONSOLIDATE_DIVES_SQL = f"""
WITH fp AS ({DIVE_FINGERPRINTS_SQL}),
nd AS (SELECT d.path, fp.checksum, d.data_path FROM dives d LEFT JOIN fp ON fp.dive = d.path),
open_groups AS (
  SELECT checksum, count(*) AS n_copies FROM nd
  WHERE checksum IS NOT NULL
  GROUP BY checksum
  HAVING NOT bool_or(path IN (SELECT path FROM canonical_dives))
     AND checksum NOT IN (SELECT checksum FROM canonical_dives WHERE checksum IS NOT NULL)
)
SELECT path, checksum, data_path, CAST(n_copies AS INTEGER) AS n_copies
FROM nd JOIN open_groups USING (checksum)
QUALIFY row_number() OVER (PARTITION BY checksum ORDER BY path) = 1
"""


def accept_canonical_dives(canonical: DataFrame, proposals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add reviewed proposals as canonical dives with priority LOW, keeping path and checksum unique.

    A proposal is rejected when its path or checksum is already canonical, or when another proposal
    has the same path or checksum (then none of the clashing proposals is accepted).
    Returns ``(new_canonical, decisions)``; decisions hold ``path, checksum, priority, accepted, reason``.
    """
    p = proposals.select(*_PROPOSAL_COLUMNS)
    path_n = p.groupBy("path").agg(F.count(F.lit(1)).alias("__np"))
    sum_n = p.where(F.col("checksum").isNotNull()).groupBy("checksum").agg(F.count(F.lit(1)).alias("__nc"))
    have_path = canonical.select(F.col("path").alias("__cp")).distinct()
    have_sum = canonical.where(F.col("checksum").isNotNull()).select(F.col("checksum").alias("__cs")).distinct()
    checked = (
        p.join(path_n, "path", "left").join(sum_n, "checksum", "left")
        .join(have_path, F.col("path") == F.col("__cp"), "left")
        .join(have_sum, F.col("checksum") == F.col("__cs"), "left")
    )
    reason = (
        F.when(F.col("__cp").isNotNull(), F.lit("path_exists"))
        .when(F.col("__cs").isNotNull(), F.lit("checksum_exists"))
        .when((F.col("__np") > 1) | (F.coalesce(F.col("__nc"), F.lit(1)) > 1), F.lit("duplicate_proposal"))
    )
    decisions = checked.select(
        "path", "checksum", "date", "invalid_image", "multiple_date", "data_path",
        F.lit("LOW").alias("priority"), reason.isNull().alias("accepted"), reason.alias("reason"),
    )
    accepted = decisions.where("accepted")
    added = accepted.select(
        *[
            (F.col(f.name) if f.name in accepted.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in canonical.schema.fields
        ]
    )
    return canonical.unionByName(added), decisions.select("path", "checksum", "priority", "accepted", "reason")


ACCEPT_CANONICAL_DIVES_SQL = f"""
WITH p AS ({ELECT_CANONICAL_DIVES_SQL})
SELECT p.path, p.checksum, 'LOW' AS priority,
       NOT (p.path IN (SELECT path FROM canonical_dives)
            OR p.checksum IN (SELECT checksum FROM canonical_dives WHERE checksum IS NOT NULL)
            OR (SELECT count(*) FROM p q WHERE q.path = p.path) > 1
            OR (SELECT count(*) FROM p q WHERE q.checksum = p.checksum) > 1) AS accepted
FROM p
"""


def refresh_canonical_checksums(dives: DataFrame, canonical: DataFrame) -> DataFrame:
    """Canonical dives whose folder now has another recorded fingerprint (opt-in refresh).

    A null on either side is no change. ``clash`` marks a new fingerprint that another canonical
    dive already holds.
    """
    d = dives.select(F.col("path"), F.col("checksum").alias("new_checksum"))
    c = canonical.select("path", F.col("checksum").alias("old_checksum"))
    changed = c.join(d, "path").where(
        F.col("old_checksum").isNotNull() & F.col("new_checksum").isNotNull()
        & (F.col("old_checksum") != F.col("new_checksum"))
    )
    holders = canonical.where(F.col("checksum").isNotNull()).select(
        F.col("checksum").alias("__h"), F.col("path").alias("__hp")
    )
    clash = (
        changed.join(holders, (F.col("new_checksum") == F.col("__h")) & (F.col("path") != F.col("__hp")), "left")
        .groupBy("path", "old_checksum", "new_checksum")
        .agg(F.max(F.col("__h").isNotNull()).alias("clash"))
    )
    return clash


REFRESH_CANONICAL_CHECKSUMS_SQL = """
SELECT c.path, c.checksum AS old_checksum, d.checksum AS new_checksum,
       EXISTS (SELECT 1 FROM canonical_dives o WHERE o.checksum = d.checksum AND o.path <> c.path) AS clash
FROM canonical_dives c JOIN dives d ON d.path = c.path
WHERE c.checksum IS NOT NULL AND d.checksum IS NOT NULL AND c.checksum <> d.checksum
"""


def plan_canonical_checksums(fingerprints: DataFrame, dives: DataFrame, canonical: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Which canonical dives take the fingerprint of their present frames.

    ``fingerprints`` are those of :func:`dive_fingerprints`; ``calibrations`` has the ``calibration_data`` of every
    calibration. One row per canonical dive: ``path, old_checksum, checksum, changed, clash, n_calibrations``.

    A dive takes a new checksum when its folder is still in ``dives`` and both checksums are known and differ.
    It keeps the old one, and ``clash`` is true, if another canonical dive has the new one or would take it too,
    so checksums stay unique. ``n_calibrations`` counts the calibrations that refer to a changed dive.
    """
    present = fingerprints.join(dives.select(F.col("path").alias("dive")).distinct(), "dive", "left_semi")
    held = canonical.select("path", F.col("checksum").alias("old_checksum")).distinct()
    found = held.join(present.select(F.col("dive").alias("path"), F.col("checksum").alias("new_checksum")), "path", "left")
    found = found.withColumn("new_checksum", F.when(F.col("old_checksum") != F.col("new_checksum"), F.col("new_checksum")))
    claims = held.select("path", F.col("old_checksum").alias("new_checksum")).unionByName(found.select("path", "new_checksum"))
    claims = claims.where("new_checksum is not null").groupBy("new_checksum").agg((F.min("path") != F.max("path")).alias("contested"))
    decided = found.join(claims, "new_checksum", "left").select(
        "path", "old_checksum", "new_checksum", F.coalesce("contested", F.lit(False)).alias("clash")
    ).withColumn("changed", F.col("new_checksum").isNotNull() & ~F.col("clash"))
    uses = calibrations.groupBy(F.col("calibration_data").alias("old_checksum")).agg(F.count("*").alias("uses"))
    return decided.join(uses, "old_checksum", "left").select(
        "path", "old_checksum", F.when(F.col("changed"), F.col("new_checksum")).otherwise(F.col("old_checksum")).alias("checksum"),
        "changed", "clash", F.when(F.col("changed"), F.coalesce("uses", F.lit(0))).otherwise(0).cast("int").alias("n_calibrations"),
    )


def replace_checksums(table: DataFrame, column: str, decided: DataFrame) -> DataFrame:
    """``table`` with the old checksums of changed dives in ``column`` replaced by their new ones."""
    new = decided.where("changed").groupBy(F.col("old_checksum").alias("__old")).agg(F.min_by("checksum", "path").alias("__new"))
    joined = table.join(new, F.col(column) == F.col("__old"), "left")
    return joined.withColumn(column, F.coalesce("__new", column)).select(*table.columns)


APPLY_CANONICAL_CHECKSUMS_SQL = f"""
WITH fp AS ({DIVE_FINGERPRINTS_SQL}),
w AS (
  SELECT c.path, c.checksum AS old, CASE WHEN fp.checksum <> c.checksum THEN fp.checksum END AS new
  FROM (SELECT DISTINCT path, checksum FROM canonical_dives) c
  LEFT JOIN fp ON fp.dive = c.path AND c.path IN (SELECT path FROM dives WHERE path IS NOT NULL)
),
k AS (
  SELECT *, new IS NOT NULL AND EXISTS (SELECT 1 FROM w o WHERE o.path <> w.path AND (o.old = w.new OR o.new = w.new)) AS clash FROM w
),
u AS (SELECT calibration_data FROM lens_cal UNION ALL SELECT calibration_data FROM depth_cal)
SELECT path, old AS old_checksum, CASE WHEN new IS NOT NULL AND NOT clash THEN new ELSE old END AS checksum,
       new IS NOT NULL AND NOT clash AS changed, clash,
       CAST(CASE WHEN new IS NOT NULL AND NOT clash THEN (SELECT count(*) FROM u WHERE u.calibration_data = k.old) ELSE 0 END AS INTEGER) AS n_calibrations
FROM k
"""


# ---------------------------------------------------------------------------------------------
# Roll-ups per dive
# ---------------------------------------------------------------------------------------------


def dive_dates(images: DataFrame, dives: DataFrame) -> DataFrame:
    """Capture date of each dive from its non-ignored frames.

    ``date`` is the mean of the distinct calendar days, rounded down; ``invalid_image`` is set when a
    frame has no date; ``multiple_date`` when there is more than one day. A dive without any dated
    frame is left out. Distinct (dive, day) pairs are reduced map-side first, so a folder with a
    huge number of frames costs one row per day in the shuffle.
    """
    days = (
        images.where(~F.col("ignore") & F.col("dive").isNotNull())
        .select("dive", F.to_date("date").alias("day"))
        .distinct()
    )
    per_dive = days.groupBy("dive").agg(
        F.count("day").alias("__n_days"),
        F.floor(F.avg(F.unix_date("day"))).cast("int").alias("__mean_day"),
        F.max(F.col("day").isNull()).alias("invalid_image"),
    ).where(F.col("__n_days") > 0)
    return per_dive.join(dives.select(F.col("path").alias("dive")).distinct(), "dive", "left_semi").select(
        F.col("dive").alias("path"),
        F.date_from_unix_date("__mean_day").alias("date"),
        "invalid_image",
        (F.col("__n_days") > 1).alias("multiple_date"),
    )


DIVE_DATES_SQL = """
WITH days AS (
  SELECT DISTINCT i.dive, CAST(i.date AS DATE) AS day
  FROM images i JOIN dives d ON d.path = i.dive
  WHERE NOT i.ignore
)
SELECT dive AS path,
       CAST(DATE '1970-01-01' + CAST(floor(avg(date_diff('day', DATE '1970-01-01', day))) AS INTEGER) AS DATE) AS date,
       bool_or(day IS NULL) AS invalid_image,
       count(day) > 1 AS multiple_date
FROM days
GROUP BY dive
HAVING count(day) > 0
"""


def apply_dive_dates(dives: DataFrame, dates: DataFrame) -> DataFrame:
    """Dives with date and flags set from :func:`dive_dates`; undated dives keep their values."""
    return update_join(dives, dates, "path", ["date", "invalid_image", "multiple_date"])


def dive_cameras(images: DataFrame, canonical: DataFrame, cameras: DataFrame) -> DataFrame:
    """Camera of each canonical dive, from the distinct camera ids of its non-ignored frames.

    A null or unregistered serial maps to null, which counts as one more value. One value: it is the
    camera (possibly null). Several: ``conflict`` and the current camera stays. Dives without frames
    are left out.
    """
    ids = camera_ids(cameras)
    frames = (
        images.where(~F.col("ignore"))
        .join(canonical_paths(canonical), "dive", "left_semi")
        .join(ids, F.col("camera_sn") == ids["serial_number"], "left")
        .select("dive", "camera_idx")
        .distinct()
    )
    per_dive = frames.groupBy("dive").agg(
        F.count(F.lit(1)).cast("int").alias("n_cameras"), F.max("camera_idx").alias("__only")
    )
    current = canonical.select(F.col("path").alias("dive"), F.col("camera").alias("__current"))
    return per_dive.join(current, "dive").select(
        F.col("dive").alias("path"),
        F.when(F.col("n_cameras") == 1, F.col("__only")).otherwise(F.col("__current")).alias("camera"),
        "n_cameras",
        (F.col("n_cameras") > 1).alias("conflict"),
    )


DIVE_CAMERAS_SQL = """
WITH ids AS (SELECT serial_number, min(idx) AS camera_idx FROM cameras WHERE serial_number IS NOT NULL GROUP BY 1),
f AS (
  SELECT DISTINCT i.dive, ids.camera_idx
  FROM images i
  LEFT JOIN ids ON ids.serial_number = i.camera_sn
  WHERE NOT i.ignore AND i.dive IN (SELECT path FROM canonical_dives)
),
g AS (SELECT dive, CAST(count(*) AS INTEGER) AS n_cameras, max(camera_idx) AS only_camera FROM f GROUP BY dive)
SELECT c.path, CASE WHEN g.n_cameras = 1 THEN g.only_camera ELSE c.camera END AS camera,
       g.n_cameras, g.n_cameras > 1 AS conflict
FROM g JOIN canonical_dives c ON c.path = g.dive
"""


def apply_dive_cameras(canonical: DataFrame, assignments: DataFrame) -> DataFrame:
    """Canonical dives with ``camera`` set where :func:`dive_cameras` found a single camera."""
    single = assignments.where(~F.col("conflict")).select("path", "camera")
    return update_join(canonical, single, "path", ["camera"])


# ---------------------------------------------------------------------------------------------
# Locations and slate chains
# ---------------------------------------------------------------------------------------------


def dive_locations(dives: DataFrame, canonical: DataFrame, data_paths: DataFrame, scope: str = "all") -> DataFrame:
    """Folders with their storage root: ``path, data_path, root_unc, canonical``.

    ``scope`` is ``'all'`` (every dives row) or ``'canonical'`` (every canonical dive).
    """
    if scope not in ("all", "canonical"):
        raise ValueError("scope must be 'all' or 'canonical'")
    rows = dives if scope == "all" else canonical
    roots = data_paths.select(F.col("idx").alias("__idx"), F.col("unc_path").alias("root_unc"))
    canon = canonical.select(F.col("path").alias("__cp")).distinct().withColumn("canonical", F.lit(True))
    return (
        rows.select("path", "data_path")
        .join(roots, F.col("data_path") == F.col("__idx"), "left")
        .join(canon, F.col("path") == F.col("__cp"), "left")
        .select("path", "data_path", "root_unc", F.coalesce("canonical", F.lit(False)).alias("canonical"))
    )


DIVE_LOCATIONS_SQL = """
SELECT d.path, d.data_path, p.unc_path AS root_unc,
       d.path IN (SELECT path FROM canonical_dives) AS canonical
FROM dives d LEFT JOIN data_paths p ON p.idx = d.data_path
"""


def resolve_slate_chains(canonical: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow each canonical dive's ``slate_images`` reference to the end of its chain.

    Pointer doubling: every round each unresolved dive jumps to where its target had got, so a chain
    of length L resolves in about log2(L) rounds of one equi-join each. A round that resolves nothing
    proves the rest lead into a cycle (root null, ``cycle`` true, ``hops`` null).
    """
    nodes = canonical.where(F.col("path").isNotNull()).select("path", "slate_images")
    targets = nodes.select(F.col("path").alias("__t"))
    state = nodes.join(targets, F.col("slate_images") == F.col("__t"), "left").select(
        "path",
        F.coalesce(F.col("__t"), F.col("path")).alias("ptr"),
        F.when(F.col("__t").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        F.col("__t").isNull().alias("done"),
    )
    if checkpoint:
        state = state.checkpoint()
    open_count = state.where(~F.col("done")).count()
    while open_count:
        nxt = state.select(
            F.col("path").alias("__p"), F.col("ptr").alias("__ptr"),
            F.col("hops").alias("__hops"), F.col("done").alias("__done"),
        )
        stepped = state.join(nxt, F.col("ptr") == F.col("__p"), "left").select(
            "path",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("__ptr")).alias("ptr"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("__hops")).alias("hops"),
            (F.col("done") | F.col("__done")).alias("done"),
        )
        stepped = stepped.checkpoint() if checkpoint else stepped.cache()
        still_open = stepped.where(~F.col("done")).count()
        state = stepped
        if still_open == open_count:
            break
        open_count = still_open
    chained = nodes.where(F.col("slate_images").isNotNull()).select("path")
    return chained.join(state, "path").select(
        "path",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("cycle"),
    )


RESOLVE_SLATE_CHAINS_SQL = """
WITH RECURSIVE walk(start, cur, hops, seen, stop) AS (
  SELECT c.path, c.path, 0, [c.path], FALSE FROM canonical_dives c WHERE c.slate_images IS NOT NULL
  UNION ALL
  SELECT w.start, n.path, w.hops + 1, list_append(w.seen, n.path), list_contains(w.seen, n.path)
  FROM walk w
  JOIN canonical_dives cur ON cur.path = w.cur
  JOIN canonical_dives n ON n.path = cur.slate_images
  WHERE NOT w.stop
),
last_step AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops, bool_or(stop) AS cycle FROM walk GROUP BY start
)
SELECT start AS path, CASE WHEN cycle THEN NULL ELSE cur END AS root,
       CASE WHEN cycle THEN NULL ELSE CAST(hops AS INTEGER) END AS hops, cycle
FROM last_step
"""


def copy_coverage(images: DataFrame) -> DataFrame:
    """For each folder, the other folders holding copies of its frames and how completely.

    Checksums are first reduced to their *copy set* (the sorted distinct folders holding them) and
    counted per set, so the pairs are expanded once per distinct set rather than once per frame: a
    full backup of a huge folder is one set with one count.
    """
    held = images.where(F.col("image_md5").isNotNull() & F.col("dive").isNotNull()).select(
        "dive", "image_md5"
    ).distinct()
    sizes = held.groupBy("dive").agg(F.count(F.lit(1)).alias("dive_frames"))
    copy_sets = (
        held.groupBy("image_md5").agg(F.array_sort(F.collect_list("dive")).alias("dives"))
        .where(F.size("dives") > 1)
        .groupBy("dives").agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        copy_sets.select(F.explode("dives").alias("dive"), "dives", "n")
        .select("dive", F.explode("dives").alias("other"), "n")
        .where(F.col("dive") != F.col("other"))
        .groupBy("dive", "other").agg(F.sum("n").alias("shared"))
    )
    other_sizes = sizes.select(F.col("dive").alias("other"), F.col("dive_frames").alias("other_frames"))
    return pairs.join(sizes, "dive").join(other_sizes, "other").select(
        "dive", "other", "shared", "dive_frames", "other_frames",
        (F.col("shared") == F.col("dive_frames")).alias("full"),
    )


COPY_COVERAGE_SQL = """
WITH held AS (SELECT DISTINCT dive, image_md5 FROM images WHERE image_md5 IS NOT NULL AND dive IS NOT NULL),
sizes AS (SELECT dive, count(*) AS n FROM held GROUP BY dive),
pairs AS (
  SELECT a.dive, b.dive AS other, count(*) AS shared
  FROM held a JOIN held b ON a.image_md5 = b.image_md5 AND a.dive <> b.dive
  GROUP BY 1, 2
)
SELECT p.dive, p.other, p.shared, s.n AS dive_frames, o.n AS other_frames, p.shared = s.n AS full
FROM pairs p JOIN sizes s ON s.dive = p.dive JOIN sizes o ON o.dive = p.other
"""
