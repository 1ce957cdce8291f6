"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def copy_to(self, target: "Location") -> None:
        """Copy this file or directory to ``target``, which must not already exist."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        if not file_util.copy(
            *self.hadoop(),
            *target.hadoop(),
            False,
            False,
            self.spark._jsc.hadoopConfiguration(),
        ):
            raise OSError(f"{self.path} could not be copied to {target.path}")

    def read_json(self) -> Any:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create this JSON file atomically, so readers never see a partial write."""
        fs, path = self.hadoop()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by someone else")
