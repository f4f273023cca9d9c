"""Failure notices that keep unattended jobs from failing silently."""

from __future__ import annotations

import datetime as dt
import html
import json
import logging
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pacesetter.schemas import TEXT, TIME, columns
from pacesetter.storage.store import Store
from pacesetter.storage.table import empty_dataframe

NOTICES = columns(job=TEXT, failed_at=TIME, cause=TEXT, subject=TEXT, body=TEXT)

_FOLDER = "notices"
_log = logging.getLogger(__name__)


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@contextmanager
def notice_on_failure(store: Store, job: str) -> Iterator[None]:
    """Write a failure notice to the store if the block raises, then re-raise for the scheduler.

    The notice is written as a plain file, because Spark itself may have failed.
    """
    try:
        yield
    except Exception as error:
        subject = f"Failed: {job}"
        notice = {
            "job": job,
            "failed_at": utc_now().isoformat(),
            "cause": f"{type(error).__name__}: {error}",
            "subject": subject,
            "body": f"<h3>{subject}</h3><pre>{html.escape(traceback.format_exc())}</pre>",
        }
        try:
            (store.folder / _FOLDER).write_text(
                f"{uuid.uuid4().hex}.json", json.dumps(notice)
            )
        except Exception:
            _log.exception("could not leave a notice of the failed %s run", job)
        raise


def read_notices(store: Store) -> DataFrame:
    """Read all failure notices in the store."""
    folder = store.folder / _FOLDER
    return (
        store.spark.read.schema(NOTICES).json(folder.path)
        if folder.exists()
        else empty_dataframe(store.spark, NOTICES)
    )
