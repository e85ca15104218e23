"""Account file exports: one partition directory of headerless CSV part files per campaign."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, explode, lit, octet_length
from pyspark.sql.types import StructType

from offerlink import schemas
from offerlink.functions.account_csv import count_records, decode_account, split_records
from offerlink.sources import folders
from offerlink.sources.frames import create_empty_df

CUTOFF_PARTITION_SCHEMA = schemas.columns(
    cutoff_date=schemas.DATE, campaign_id=schemas.LONG
)
RECORDS_PER_PIECE = 500_000
BYTES_PER_PART_FILE = 256 << 20

# By default Spark skips a row whose only value is null, trims values, escapes with a backslash
# and quotes a value that starts with the comment character, `#`.
_LOSSLESS_CSV_OPTIONS = {
    "nullValue": '""',
    "escape": '"',
    "comment": ",",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On a mounted file system, stop Hadoop from writing checksum files next to the part files that
# are passed to handlers.
_PART_FILES_ONLY_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class CampaignFiles:
    """One export: a folder per campaign, as in `cutoff_date=2019-01-31/campaign_id=4107/`.

    `layout` lists the date and integer columns that make up a folder's path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: StructType = CUTOFF_PARTITION_SCHEMA,
    ):
        self.spark = spark
        self.root = root
        self.layout = layout

    def write(self, df: DataFrame, records_per_piece: int = RECORDS_PER_PIECE) -> None:
        """Write one CSV record per row of a materialized table. The root must not exist yet.

        Each task reads one input file, so the table should be stored in bounded ranges of the
        partition columns, as produced by `distinct_ranges`. A small campaign then usually gets one
        part file and a large one is spread over many tasks. Each part file is read back as a single
        string, so its record count is capped assuming every record is as long as the longest.
        """
        (max_account_bytes,) = df.agg(F.max(octet_length("account_id"))).first()
        records_per_piece = min(
            records_per_piece, math.ceil(BYTES_PER_PART_FILE / (max_account_bytes or 1))
        )
        with folders.file_by_file(df.sparkSession):
            (
                df.select(*self.layout.names, "account_id")
                .write.partitionBy(self.layout.names)
                .options(
                    maxRecordsPerFile=records_per_piece,
                    **_LOSSLESS_CSV_OPTIONS,
                    **_PART_FILES_ONLY_OPTIONS,
                )
                .csv(self.root)
            )

    def read_accounts(self) -> DataFrame:
        """Return the partition columns and `account_id` (null if empty) for each CSV record."""
        record_col = explode(split_records(col("value"))).alias("record")
        return (
            self._pieces()
            .select(*self.layout.names, record_col)
            .select(
                *self.layout.names, decode_account(col("record")).alias("account_id")
            )
        )

    def count_records(self) -> DataFrame:
        """Return the partition columns and `file_records` for each existing campaign partition."""
        record_count = F.sum(count_records(col("value"))).alias("file_records")
        return self._pieces().groupBy(self.layout.names).agg(record_count)

    def _pieces(self) -> DataFrame:
        """Read each part file as one string. The CSV reader would skip blank records and BOMs."""
        schema = schemas.columns(self.layout, value=schemas.TEXT)
        if not folders.exists(self.spark, f"{self.root}/{self.layout.names[0]}=*"):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).text(self.root, wholetext=True)


def build_campaign_folder_path(
    root: Column, layout: StructType = CUTOFF_PARTITION_SCHEMA
) -> Column:
    """Build the path of a row's campaign partition within the export at `root`."""
    segments = [
        concat(lit(f"{name}="), col(name).cast("string")) for name in layout.names
    ]
    return concat_ws("/", root, *segments)
