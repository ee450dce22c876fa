"""Opening files of shared storage inside Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or absolute path, with Hadoop's names for S3 understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))
