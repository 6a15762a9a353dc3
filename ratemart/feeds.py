"""Schemas, file headers, categorical values and readers for the three carrier feeds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Values as they appear in the feeds.
OTHER_PROVINCE = "其他"
NOT_BAGGED = "否"
MISSING_MARKER = "NaN"
MISSING_LABEL = "缺失信息"
LIGHT = "轻微破损"
MEDIUM = "一般破损"
SEVERE = "严重破损"
FRESH = "生鲜件"
FRAGILE = "易碎件"
BULKY = "大件"

SEVERITIES = (LIGHT, MEDIUM, SEVERE)
DAMAGE_ATTRIBUTES = ("severity", "bagged", "product_type", "repacked")

WAREHOUSE_PREFIX = "warehouse:"


class Field(NamedTuple):
    """A feed column: its name in this library, its header in export files and its Spark type."""

    name: str
    header: str
    dtype: str = "string"


@dataclass(frozen=True)
class Feed:
    """A feed definition. `marker` is the filename substring that identifies its export files."""

    name: str
    marker: str
    fields: tuple[Field, ...]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)


BIZ_DATE = Field("biz_date", "日期")
_ORIGIN = (
    BIZ_DATE,
    Field("province", "省区名称"),
    Field("center_code", "中心编码"),
    Field("center", "中心名称"),
)

DAMAGE = Feed(
    name="damage",
    marker="破损",
    fields=(
        *_ORIGIN,
        Field("reporting_center", "上报中心名称"),
        Field("severity", "破损程度"),
        Field("bagged", "是否装包"),
        Field("product_type", "产品类型"),
        Field("repacked", "是否换包装"),
        Field("waybill_no", "运单号", "bigint"),
        Field("reported_at", "上报时间", "timestamp_ntz"),
        Field("weight_kg", "重量.kg", "double"),
        Field("remark", "备注"),
    ),
)

VOLUME = Feed(
    name="volume",
    marker="下车",
    fields=(
        *_ORIGIN,
        Field("dest_center", "目的中心名称"),
        Field("unloaded", "下车票数", "bigint"),
    ),
)

COMPLAINTS = Feed(
    name="ccr",
    marker="ccr",
    fields=(
        Field("ticket_id", "工单 编号", "bigint"),
        Field("waybill_no", "运单号", "bigint"),
        Field("opened_at", "受理-时间", "timestamp_ntz"),
        Field("channel", "Channel"),
        Field("claim_amount", "claim.amount", "decimal(12,2)"),
        Field("reply_hours", "1st reply hours", "double"),
        Field(
            "upheld",
            "claim upheld after review by the duty manager of the receiving center",
            "boolean",
        ),
    ),
)

# In matching order: a file is assigned to the first feed whose marker appears in its name.
FEEDS = (VOLUME, DAMAGE, COMPLAINTS)

# Column headers used by the carrier's offices for the detail, summary, mart and report tables.
CHINESE_HEADERS = {
    **{field.name: field.header for field in DAMAGE.fields},
    "route": "线路",
    "unloaded": "下车量",
    "damaged": "破损量",
    "loose": "单件票数",
    "loose_pct": "单件占比",
    "damage_rate": "破损率",
    "change_pct": "环比",
    "period_unloaded": "月下车量",
    "period_damaged": "月破损量",
    "period_rate": "月破损率",
}


class RawFeeds(NamedTuple):
    """Raw damage reports and raw unloading volumes, with `biz_date` as an unparsed string."""

    damage: DataFrame
    volume: DataFrame


def loaded_view_name(raw_table: str) -> str:
    """Return the name of the view that exposes a raw table's completed loads with this library's column names."""
    return f"{raw_table}_rows"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory.

    If `data_dir` is `warehouse:<name>`, read the feed loaded into that warehouse instead.
    """
    if str(data_dir).startswith(WAREHOUSE_PREFIX):
        return spark.table(
            f"{data_dir.removeprefix(WAREHOUSE_PREFIX)}.{loaded_view_name(table)}"
        )
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAMAGE.raw_table)


def read_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOLUME.raw_table)


def read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPLAINTS.raw_table)


def read_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    return RawFeeds(read_damage(spark, data_dir), read_volume(spark, data_dir))
