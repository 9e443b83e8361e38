"""Definitions of the seven source feeds: landing location, field mapping and target raw table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Parquet archives of (file_path, file_bytes) that can be used in place of a landing folder.
FEED_ARCHIVE = "landing_feed_files"
MASTER_ARCHIVE = "landing_master_files"

_LINEAGE_DDL = "source_file string, ingest_timestamp timestamp_ltz, batch_id string"


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for a source feed, whose ``name`` matches its landing folder.

    ``fields`` maps the expected source fields, in their usual order, to column names. Columns are strings
    unless listed in ``types``. A ``dated`` feed lands in ``ingest_date=`` partition folders. ``appends``
    controls whether a load appends to the raw table or overwrites it.
    """

    name: str
    table: str
    fields: Mapping[str, str]
    archive: str = FEED_ARCHIVE
    separator: str | None = None
    dated: bool = False
    appends: bool = True
    types: Mapping[str, str] = field(default_factory=dict)
    lineage: str = _LINEAGE_DDL
    exported_as: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names for the expected source fields."""
        return list(self.fields.values())

    @property
    def origin_columns(self) -> list[str]:
        """The lineage columns that identify a row's landing location."""
        return ["ingest_date", "source_file"] if self.dated else ["source_file"]

    @property
    def raw_schema(self) -> str:
        """The base schema of the feed's raw table, as a DDL string."""
        columns = [
            f"{column} {self.types.get(column, 'string')}" for column in self.columns
        ]
        if self.dated:
            columns.append("ingest_date date")
        return ", ".join([*columns, self.lineage])

    def export_path(self, folder: str) -> str:
        """Return the path of this feed's exported raw table under ``folder``."""
        return f"{folder}/{self.exported_as or self.table}.parquet"


def _identity_mapping(names: str) -> dict[str, str]:
    return {name: name for name in names.split()}


OBSERVATION_TYPES = {
    "obs_date": "string",
    "temp_max_c": "double",
    "temp_min_c": "double",
    "rain_mm": "double",
    "humidity_pct": "bigint",
}

# Field names match the source systems, and are lowercased for case-insensitive feeds.
BILLING = Feed(
    "billing",
    "sap_billing",
    _identity_mapping(
        "mandt vbeln posnr fkart fkdat erdat aedat kunnr matnr werks vtweg spart lifnr fkimg vrkme "
        "netwr mwsbp waerk zzunitprice zzdiscpct zterm zzordchan zzloyalty_id zzpromo_code"
    ),
    separator="|",
    dated=True,
    appends=False,
)
CUSTOMER = Feed(
    "customer",
    "kna1_customer",
    _identity_mapping(
        "mandt kunnr name1 stras ort01 regio ktokd zztier zzareatype erdat klimk zzcoolers zzexclusive "
        "zzlat zzlon loevm"
    ),
    separator=",",
)
MATERIAL = Feed(
    "material",
    "mara_material",
    _identity_mapping(
        "matnr maktx matkl meins zzbrand zzcategory zzabv zzpackml zzpacktype zzunitscase zzlistprice zzlaunchdate"
    ),
    archive=MASTER_ARCHIVE,
    separator=",",
)
CALENDAR = Feed(
    "calendar",
    "holiday_calendar",
    _identity_mapping(
        "cal_date holiday_name public_holiday poya_day liquor_sales_prohibited"
    ),
    archive=MASTER_ARCHIVE,
    separator=",",
)
ORDERS = Feed(
    "orders",
    "sfa_orders",
    {
        **_identity_mapping("orderid sapbillingdoc deviceid repid outlet"),
        "lines": "orderlines",
        **_identity_mapping(
            "orderchannel paymentterms syncstatus capturedat syncedat appversion"
        ),
    },
    dated=True,
)
WEATHER = Feed(
    "weather",
    "weather_raw",
    {
        name: name.lower()
        for name in ("stationId", "station", "retrievedAt", "observations")
    },
    types={
        "observations": f"array<struct<{', '.join(map(' '.join, OBSERVATION_TYPES.items()))}>>"
    },
)
DISTRIBUTOR = Feed(
    "distributor",
    "distributor_master_raw",
    {letter: f"col_{position:02d}" for position, letter in enumerate("ABCDEFG")},
    archive=MASTER_ARCHIVE,
    appends=False,
    lineage="source_file string, row_num int, ingest_timestamp timestamp_ltz",
    exported_as="distributor_sheet",
)

DELIMITED_FEEDS = (BILLING, CUSTOMER, MATERIAL, CALENDAR)
ALL_FEEDS = (BILLING, CUSTOMER, MATERIAL, ORDERS, DISTRIBUTOR, WEATHER, CALENDAR)
