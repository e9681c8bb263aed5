"""Opening files by path or URI inside executor tasks.

Storage roots, blob stores and the work folder may be plain paths (a mount every executor sees) or
URIs of a shared store (``file:``, ``hdfs://``, ``s3://``, ...). Spark hands back its checkpoint
folder as a URI, so Python code in tasks must never treat such a string as a local path.
:class:`Files` resolves each string through ``pyarrow.fs`` and keeps one file system per scheme
and host for the life of a task.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import quote

import pyarrow.fs as pafs

from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

# However small files are, opening one takes its time, so tasks are dealt a number of files and not of bytes.
FILES_PER_TASK = 20_000


def tasks_for(n_files: int) -> int:
    """Into how many tasks the work on up to ``n_files`` files is cut."""
    return -(-max(1, n_files) // FILES_PER_TASK)


class Files:
    """File systems of the paths and URIs one task opens, made once per scheme and host."""

    def __init__(self) -> None:
        self._by_prefix: dict[str, pafs.FileSystem] = {}
        self._made: set[tuple[int, str]] = set()

    def resolve(self, uri: str) -> tuple[pafs.FileSystem, str]:
        """The file system holding ``uri`` and the path within it."""
        for prefix, fs in self._by_prefix.items():
            rest = uri[len(prefix):]
            # "file:/x" and "file:///x" share a scheme but not a prefix form; resolve the other anew.
            if (uri.startswith(prefix) if prefix else uri.startswith("/")) and not rest.startswith("//"):
                return fs, rest
        # In a URI, spaces and the like have to be escaped; in a plain path they stand for themselves.
        fs, path = pafs.FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@?=&"))
        if uri.endswith(path):
            self._by_prefix[uri[: len(uri) - len(path)]] = fs
        return fs, path

    def size(self, uri: str) -> int | None:
        """Length of the file at ``uri``; None if there is no file there."""
        try:
            fs, path = self.resolve(uri)
            info = fs.get_file_info(path)
        except (OSError, ValueError, TypeError):
            return None
        return info.size if info.type == pafs.FileType.File else None

    def read(self, uri: str, limit: int) -> bytes:
        """At most ``limit`` bytes from the start of the file at ``uri``."""
        fs, path = self.resolve(uri)
        with fs.open_input_stream(path) as fh:
            return fh.read(limit)

    def chunks(self, uri: str, chunk: int):
        """The file at ``uri`` in blocks of ``chunk`` bytes."""
        fs, path = self.resolve(uri)
        with fs.open_input_stream(path) as fh:
            while block := fh.read(chunk):
                yield block

    def write_atomic(self, uri: str, content: bytes) -> None:
        """Write ``content`` to ``uri`` under a temporary name, then move it into place.

        A retried task rewrites the same file; a reader never sees a half-written one.
        """
        fs, path = self.resolve(uri)
        tmp = f"{self._make_folder(fs, path)}/.{uuid.uuid4().hex}.part"
        with fs.open_output_stream(tmp) as fh:
            fh.write(content)
        fs.move(tmp, path)

    def _make_folder(self, fs: pafs.FileSystem, path: str) -> str:
        """The folder of ``path``, made at its first use."""
        folder = path.rsplit("/", 1)[0]
        if (id(fs), folder) not in self._made:
            fs.create_dir(folder, recursive=True)
            self._made.add((id(fs), folder))
        return folder

    def write(self, uri: str, content: bytes) -> None:
        """Write ``content`` to ``uri`` in place, for files that nobody reads before all are written."""
        fs, path = self.resolve(uri)
        self._make_folder(fs, path)
        with fs.open_output_stream(path) as fh:
            fh.write(content)

    def checksum(self, uri: str, chunk: int = 1 << 20) -> str:
        """Lowercase hex MD5 of the file at ``uri``, read in blocks."""
        digest = hashlib.md5()
        for block in self.chunks(uri, chunk):
            digest.update(block)
        return digest.hexdigest()

    def copy_verified(self, source: str, target: str, partial: str, checksum: str, chunk: int = 1 << 20) -> bool:
        """Copy a file whose MD5 is ``checksum``, unless ``target`` already holds just that; tells whether it copied.

        The copy is written into the folder ``partial``, read back, and moved into place only if its content is
        right, so ``target`` is never half-written. A source that has another content by now is an ``OSError``.
        """
        if self.size(target) is not None and self.checksum(target) == checksum:
            return False
        (fs, path), (_, part) = self.resolve(target), self.resolve(f"{partial}/{uuid.uuid4().hex}")
        self._make_folder(fs, path)
        self._make_folder(fs, part)
        with fs.open_output_stream(part) as fh:
            for block in self.chunks(source, chunk):
                fh.write(block)
        found = hashlib.md5()
        with fs.open_input_stream(part) as fh:
            while block := fh.read(chunk):
                found.update(block)
        if found.hexdigest() != checksum:
            raise OSError(f"the copy of {source} has another checksum than the file had when it was listed")
        fs.move(part, path)
        return True

    def drop_folder(self, uri: str) -> None:
        """Remove a folder that the caller made, with what is in it; a missing one is fine."""
        fs, path = self.resolve(uri)
        fs.delete_dir_contents(path, missing_dir_ok=True)
        if fs.get_file_info(path).type == pafs.FileType.Directory:
            fs.delete_dir(path)

    def entries(self, root: str, folder: str):
        """``(path, is_folder, modification time, size)`` of what lies directly in ``folder`` below ``root``.

        Hidden and empty files count. For the root itself (``''``) the first entry is the root, as ``'.'``.
        """
        fs, base = self.resolve(root.rstrip("/") + "/")
        base = base.rstrip("/") + "/"
        if not folder and fs.get_file_info(base).type == pafs.FileType.Directory:
            yield ".", True, None, None
        for info in fs.get_file_info(pafs.FileSelector(base + folder, allow_not_found=True)):
            if info.type in (pafs.FileType.File, pafs.FileType.Directory):
                path = f"{folder}/{info.base_name}" if folder else info.base_name
                yield path, info.type == pafs.FileType.Directory, info.mtime, info.size
