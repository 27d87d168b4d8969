"""Default versioned storage for trained models, so that other sessions can find them."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.files import Folder

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = ".complete"
# Config keys for the root directory, in order of precedence.
_ROOT_DIR_CONFIG_KEYS = (
    "spark.tallyhouse.models.dir",
    "spark.checkpoint.dir",
    "spark.sql.warehouse.dir",
)


@contextmanager
def saving(spark: SparkSession, name: str, path: str | None = None) -> Iterator[str]:
    """Yield a model's output path: ``path`` if given, otherwise a new version under ``name``.

    A version is marked complete only if the block exits without an error and has written output.
    """
    if path:
        yield path
        return
    versions = _model_versions_folder(spark, name)
    version = f"{datetime.now(UTC):%Y%m%d%H%M%S%f}-{uuid4().hex}"
    yield f"{versions.location}/{version}"
    if versions.has(version):
        versions.create_text(version + _SUCCESS_MARKER, "")
        logger.info("saved the model %s in %s/%s", name, versions.location, version)


def get_latest_model_path(spark: SparkSession, name: str) -> str:
    """Return the path of the latest complete version of the named model."""
    versions = _model_versions_folder(spark, name)
    entries = versions.names() if versions.has("") else []
    if not (markers := [entry for entry in entries if entry.endswith(_SUCCESS_MARKER)]):
        raise LookupError(f"no model has been saved in {versions.location}")
    return f"{versions.location}/{markers[-1].removesuffix(_SUCCESS_MARKER)}"


def _model_versions_folder(spark: SparkSession, name: str) -> Folder:
    root = next(
        filter(None, (spark.conf.get(key, None) for key in _ROOT_DIR_CONFIG_KEYS))
    )
    return Folder(spark, f"{root}/tallyhouse-models/{name}")
