"""Directory listing and small metadata file I/O on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the session's Hadoop FileSystem API. Never deletes data."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str, folders_only: bool = False) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        filtered = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        return sorted(entry.getPath().getName() for entry in filtered)

    def modified_at(self, path: str) -> int:
        """Return the modification time of ``path`` in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def size_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, source_path: str, target_path: str) -> None:
        """Publish a completed write atomically by renaming it. Fail if the target exists."""
        fs, hadoop_path = self._locate(target_path)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(source_path), hadoop_path
        ):
            raise FileExistsError(target_path)

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically using :meth:`publish`."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a small binary file atomically using :meth:`publish`."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_path, path)
