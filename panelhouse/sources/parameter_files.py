"""The parameter lists as people keep them: one CSV file per list, such as `countries.csv`."""

import logging
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import MissingInputError
from panelhouse.operators.numbering import add_row_numbers
from panelhouse.scratch import checkpoint
from panelhouse.sources.saved_csv import CsvSource

logger = logging.getLogger(__name__)


class ParameterListFormat(NamedTuple):
    """A list's entry column header, and whether the file and its detail column are required."""

    entry_header: str
    is_required: bool = False
    needs_detail: bool = False


# The column headers that the analysts use in each list's file.
DETAIL_HEADER = "Descripcion"
LIST_FORMATS = {
    "countries": ParameterListFormat("CodPais", is_required=True),
    "indicators": ParameterListFormat("CodIndicador", is_required=True),
    "classes": ParameterListFormat("IndicadorRentabilidad", needs_detail=True),
    "selected": ParameterListFormat("Pais"),
    "aliases": ParameterListFormat("Pais", needs_detail=True),
}


class ParameterFiles:
    """The parameter files in a directory. `present` maps list names to the files that exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = {
            name: CsvSource(spark, f"{folder}/{name}.csv") for name in LIST_FORMATS
        }
        self.present = {
            name: source for name, source in self._files.items() if source.exists()
        }

    @cached_property
    def faults(self) -> list[str]:
        """One error message for each missing required file and each file that lacks a required column."""
        errors = []
        for name, (entry_header, is_required, needs_detail) in LIST_FORMATS.items():
            if is_required or name in self.present:
                try:
                    self._files[name].positions(
                        [entry_header, DETAIL_HEADER]
                        if needs_detail
                        else [entry_header]
                    )
                except MissingInputError as error:
                    errors.append(str(error))
        return errors

    @cached_property
    def lines(self) -> DataFrame:
        """All records in the `run_parameters` schema, with a sequential `line_id` across files, starting at 1.

        Values are unchanged, except that empty strings become null. The records are checkpointed, so all steps see the
        same parameters even if a file is edited during a run.
        """
        if self.faults:
            raise MissingInputError(" ".join(self.faults))
        for name in self._files.keys() - self.present.keys():
            logger.warning(
                "The parameter file %s is absent and was skipped.",
                self._files[name].path,
            )
        records_df = checkpoint(
            reduce(DataFrame.union, map(self._records, self.present))
        )
        numbered_df, _ = add_row_numbers(
            records_df, ["list_no", "part", "split", "place"], "line_id"
        )
        return numbered_df.select(
            (F.col("line_id") + 1).alias("line_id"), "list_name", "entry", "detail"
        )

    def _records(self, list_name: str) -> DataFrame:
        source = self.present[list_name]
        entry_header = LIST_FORMATS[list_name].entry_header
        has_detail = DETAIL_HEADER in source.header
        return source.columns(
            [entry_header, DETAIL_HEADER] if has_detail else [entry_header]
        ).select(
            F.lit(list(LIST_FORMATS).index(list_name)).alias("list_no"),
            F.input_file_name().alias("part"),
            F.input_file_block_start().alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.lit(list_name).alias("list_name"),
            F.col(entry_header).alias("entry"),
            (F.col(DETAIL_HEADER) if has_detail else F.lit(None).cast("string")).alias(
                "detail"
            ),
        )
