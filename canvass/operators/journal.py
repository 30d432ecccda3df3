"""A delivery journal that persists the result of each send before the next one starts."""

import hashlib
import json
import re
from contextlib import suppress

from pyarrow.fs import FileSystem, FileType

from canvass.operators.calls import ServiceResponse


class JobJournal:
    """The journal file for one job in one run, with one line per send.

    Attributes:
        earlier: Maps position to the response and send time of each completely written entry.
    """

    def __init__(self, filesystem: FileSystem, path: str):
        self._files = filesystem
        self._path = path
        self._kind = filesystem.type_name
        self._text = bytearray()
        self.earlier: dict[int, tuple[ServiceResponse, float]] = {}
        if filesystem.get_file_info(path).type != FileType.NotFound:
            with filesystem.open_input_stream(path) as stream:
                self._text += stream.readall()
        for line in self._text.splitlines():
            with suppress(ValueError):
                pos, *response_fields, sent_at = json.loads(line)
                self.earlier[pos] = ServiceResponse(*response_fields), sent_at

    def note(self, pos: int, response: ServiceResponse, sent_at: float) -> None:
        """Persist the result of a send."""
        # The leading newline separates this entry from any partial write left by a crash.
        line = b"\n" + json.dumps([pos, *response, sent_at]).encode()
        if self._kind == "local":
            with open(self._path, "ab") as stream:
                stream.write(line)
        elif self._kind == "hdfs" and self._text:
            with self._files.open_append_stream(self._path) as stream:
                stream.write(line)
        else:
            # Object stores do not support append, but they overwrite files atomically.
            with self._files.open_output_stream(self._path) as stream:
                stream.write(self._text + line)
        self._text += line
        self.earlier[pos] = response, sent_at


class Journal:
    """A directory shared by all workers, with one small file per job. Open it inside a task.

    A task retried after an executor loss or a restart finds its previous sends here and skips
    them. Only the send that was in flight during the crash has no entry.

    Workers do not know Spark's default file system, so resolve the directory with
    `files.qualify_path` first.
    """

    def __init__(self, directory: str):
        self._files, self._folder = FileSystem.from_uri(_to_arrow_uri(directory))
        self._files.create_dir(self._folder)

    def of_job(self, run_id: str, job_id: str) -> JobJournal:
        """Open a job's journal. Files are sharded over 256 subdirectories to limit directory size."""
        digest = hashlib.sha256(json.dumps([run_id, job_id]).encode()).hexdigest()
        self._files.create_dir(shard_dir := f"{self._folder}/{digest[:2]}")
        return JobJournal(self._files, f"{shard_dir}/{digest[2:]}")


def _to_arrow_uri(path: str) -> str:
    """Convert a Spark path for Arrow, which expects percent-encoding and different URI schemes."""
    if path.startswith(("/", "file:")):
        return re.sub("^file:(//)?", "", path)
    return re.sub("^s3[an]:", "s3:", path).replace("%", "%25").replace(" ", "%20")
