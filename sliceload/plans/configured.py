"""Run the copy jobs defined in a configuration table sequentially."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from sliceload.errors import BadTarget, CopyFailed, RequestRejected
from sliceload.operators.buckets import check_slice_count
from sliceload.operators.shaping import find_fields
from sliceload.plans.copy import Mode, copy_table
from sliceload.plans.splits import SplitStrategy
from sliceload.sinks.audit import AuditLog
from sliceload.sinks.target import Target
from sliceload.sources.links import Link, is_qualified_name
from sliceload.storage import create_small_dataframe

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    job_id bigint, status string, n_rows bigint, copied_columns string, run_id string,
    reason string"""


@dataclass(frozen=True)
class ConfiguredCopyRunner:
    """Runs configured copy jobs with shared settings.

    ``open_target`` receives an upper-case ``OWNER.TABLE`` and the fields to be copied. It is called
    only for requests that passed validation, so it can safely create the table.
    """

    link: Link
    open_target: Callable[[str, list[StructField]], Target]
    split: SplitStrategy
    default_columns: Sequence[str]
    audit: AuditLog

    def run(self, jobs_df: DataFrame) -> DataFrame:
        """Run the jobs in ``job_id`` order and return one report row per job.

        A failed job does not stop the others. ``status`` is COMPLETED, the error code of the check
        that rejected the request, or FAILED if a valid request failed at runtime.
        """
        report = [
            {"job_id": job.job_id, **self._outcome(job)}
            for job in jobs_df.orderBy("job_id").toLocalIterator()
        ]
        return create_small_dataframe(self.audit.spark, report, _REPORT_SCHEMA)

    def _outcome(self, job: Row) -> dict[str, Any]:
        try:
            return self._copy(job)
        except RequestRejected as error:
            logger.info("job %s was refused: %s", job.job_id, error)
            return {"status": error.code, "reason": str(error)}
        except (CopyFailed, PySparkException, Py4JJavaError) as error:
            logger.error("job %s failed: %s", job.job_id, error)
            return {"status": "FAILED", "reason": str(error)}

    def _copy(self, job: Row) -> dict[str, Any]:
        source = self.link.open(job.source_table)
        if not is_qualified_name(job.target_table):
            raise BadTarget(
                f"{job.target_table!r} is not a name of the form owner.table"
            )
        check_slice_count(job.max_slices)
        columns = (
            self.default_columns
            if job.column_list is None
            else job.column_list.split(",")
        )
        fields = find_fields(
            source.rows.schema, (name.strip(" ") for name in columns), "source"
        )
        source.check_filter(job.filter_text)

        result = copy_table(
            source,
            self.open_target(job.target_table.upper(), fields),
            job.max_slices,
            self.split,
            audit=self.audit,
            mode=Mode.EXCHANGE if job.use_exchange else Mode.INSERT,
            predicate=job.filter_text,
            columns=[field.name for field in fields],
        )
        return {
            "status": result.status,
            "n_rows": result.n_rows,
            "copied_columns": ",".join(sorted(field.name.upper() for field in fields)),
            "run_id": result.run.run_id,
        }
