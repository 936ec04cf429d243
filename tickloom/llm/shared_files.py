"""Write and range-read multi-member gzip files in a directory shared by all tasks."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyarrow.fs import FileSystem

_GZIP_WBITS = 31


class MemberWriter:
    """Writes gzip members to a hidden temporary file, which ``publish`` renames to its final path.

    A failed task therefore never leaves a partial file at a final path, and task attempts never share a file.
    """

    def __init__(self, dir_uri: str, suffix: str):
        self._file_system, dir_path = FileSystem.from_uri(dir_uri)
        self._file_system.create_dir(dir_path)
        self._name = uuid.uuid4().hex + suffix
        self._hidden_path, self._final_path = (
            f"{dir_path}/.{self._name}.open",
            f"{dir_path}/{self._name}",
        )
        self._stream = self._file_system.open_output_stream(
            self._hidden_path, compression=None, buffer_size=2**20
        )
        self.size = 0

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()

    def add(self, data: bytes) -> tuple[int, int]:
        """Append ``data`` as one gzip member, and return its offset and compressed length."""
        member = zlib.compress(data, level=3, wbits=_GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self) -> str:
        """Close the file, move it to its final path and return its name."""
        self._stream.close()
        self._file_system.move(self._hidden_path, self._final_path)
        return self._name


class MemberReader:
    """Reads individual gzip members from a file by byte range."""

    def __init__(self, dir_uri: str, name: str):
        file_system, dir_path = FileSystem.from_uri(dir_uri)
        self._file = file_system.open_input_file(f"{dir_path}/{name}")

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, offset: int, length: int) -> bytes:
        return zlib.decompress(self._file.read_at(length, offset), wbits=_GZIP_WBITS)


def read_members(
    dir_uri: str, locations: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the member at each (file name, offset, length). Consecutive reads from a file reuse its handle."""
    for name, file_locations in groupby(locations, key=lambda location: location[0]):
        with MemberReader(dir_uri, name) as reader:
            yield from (
                reader.read(offset, length) for _, offset, length in file_locations
            )
