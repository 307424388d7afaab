"""Hadoop FileSystem helpers for file operations that the DataFrame API lacks."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._made_here = spark, False
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._path.toString()}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority Spark would use."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def has_loose_files(self) -> bool:
        """Return whether this is a file or a directory with top-level data files."""
        top_level_files = self._file_system.globStatus(self._path.suffix("/[^_.]*.*"))
        return bool(top_level_files) or self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create or overwrite an empty file, updating its modification time."""
        self._file_system.create(self._path, True).close()

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each directory entry, in epoch seconds."""
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._file_system.listStatus(self._path)
        }

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")

    def remove_file(self) -> None:
        """Delete a single file. Fails on a non-empty directory."""
        self._file_system.delete(self._path, False)

    def make_new_folder(self, temporary: bool = False) -> None:
        """Create a directory, failing if it exists. If ``temporary``, delete it on app exit."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.make_folder()
        self._made_here = True
        if temporary:
            self._file_system.deleteOnExit(self._path)

    def remove_new_folder(self) -> None:
        """Recursively delete the directory. Fails unless this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self._path} was not made by this job")
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
