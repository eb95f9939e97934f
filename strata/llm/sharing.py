"""Data that every Python worker needs once, such as a model or vocabulary."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark import Broadcast
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Shared:
    """Broadcast bytes, equal by content, so that workers can cache what they build from them."""

    key: str
    content: Broadcast = field(compare=False)

    @property
    def value(self) -> bytes:
        return self.content.value


def share(spark: SparkSession, content: bytes) -> Shared:
    return Shared(hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content))
