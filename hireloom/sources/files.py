"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the names of the files and folders directly under ``folder``."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a small file unless ``path`` exists. Return whether it was created."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(target) and self._system.rename(
            temp_path, target
        )

    def make_private_folder(self, parent: str) -> "PrivateFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        return PrivateFolder(self._system, self._path(parent, f"scratch-{uuid4().hex}"))


class PrivateFolder:
    """A temporary folder owned by this process. The library never deletes any other kind of folder.

    It is deleted when ``remove`` is called or when the application exits.
    """

    def __init__(self, fs, folder):
        self._system, self._folder = fs, folder
        self.path: str = folder.toString()
        fs.mkdirs(folder)
        fs.deleteOnExit(folder)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
