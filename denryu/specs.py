"""Feed specifications and fixed lookups.

A feed spec says how a landed file of one source is read and checked: the raw header
names it must carry, its key, the columns that may not be null, the inclusive value
ranges and the step of its time grid.  The lookups are the fixed area, market and
intertie tables of the Japanese grid.  Everything here is plain data; the jobs that
use it live in the other modules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Grid areas: (area_id, area_code, area_name, display_order, is_market_area).
# Okinawa is a grid area but has no day-ahead market price.
AREAS: tuple[tuple[int, str, str, int, bool], ...] = (
    (1, "01", "北海道", 1, True),
    (2, "02", "東北", 2, True),
    (3, "03", "東京", 3, True),
    (4, "04", "中部", 4, True),
    (5, "05", "北陸", 5, True),
    (6, "06", "関西", 6, True),
    (7, "07", "中国", 7, True),
    (8, "08", "四国", 8, True),
    (9, "09", "九州", 9, True),
    (10, "10", "沖縄", 10, False),
)

MARKET_AREAS: tuple[tuple[str, str], ...] = tuple((code, name) for _, code, name, _, market in AREAS if market)

# Markets: (market_code, market_name, description).
MARKETS: tuple[tuple[str, str, str], ...] = (
    ("jepx_spot", "JEPX Spot", "JEPX spot market"),
    ("jepx_intraday", "JEPX Intraday", "JEPX intraday market"),
)

# Intertie lines between two areas: (line name, from area, to area).
INTERTIES: tuple[tuple[str, str, str], ...] = (
    ("北海道・本州間電力連系設備", "北海道", "東北"),
    ("相馬双葉幹線", "東北", "東京"),
    ("周波数変換設備", "東京", "中部"),
    ("三重東近江線", "中部", "関西"),
    ("南福光連系所・南福光変電所の連系設備", "中部", "北陸"),
    ("越前嶺南線", "北陸", "関西"),
    ("西播東岡山線・山崎智頭線", "関西", "中国"),
    ("阿南紀北直流幹線", "四国", "関西"),
    ("本四連系線", "中国", "四国"),
    ("関門連系線", "中国", "九州"),
    ("北陸フェンス", "中部", "北陸"),
)

# Markers that stand for an empty cell in the landed CSV files.
NULL_MARKERS: tuple[str, ...] = ("", "-", "－")

# Header of the reserve ZIP member that holds the block table.
RESERVE_MEMBER_HINT = "エリア名"

SOURCES: tuple[str, ...] = (
    "jepx_spot",
    "jepx_intraday",
    "occto_reserve_ratio",
    "occto_intertie",
    "occto_trunk",
    "occto_generation_unit",
)

# Codec detection order for files whose feed does not force one.
DETECT_ORDER: tuple[str, ...] = ("utf-8", "cp932", "shift_jis", "euc_jp")


@dataclass(frozen=True)
class FeedSpec:
    """How one source is read, keyed and checked."""

    source_name: str
    fact_table: str
    expected_columns: tuple[str, ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...]
    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    frequency_minutes: int = 30
    forced_encoding: str | None = None
    slot_pattern: str | None = None
    series_column: str | None = None

    @property
    def measure_columns(self) -> tuple[str, ...]:
        return tuple(self.ranges)


SPOT = FeedSpec(
    source_name="jepx_spot",
    fact_table="fact_spot_30m",
    expected_columns=(
        "受渡日",
        "時刻コード",
        "売り入札量(kWh)",
        "買い入札量(kWh)",
        "約定総量(kWh)",
        "システムプライス(円/kWh)",
        "エリアプライス北海道(円/kWh)",
        "エリアプライス東北(円/kWh)",
        "エリアプライス東京(円/kWh)",
        "エリアプライス中部(円/kWh)",
        "エリアプライス北陸(円/kWh)",
        "エリアプライス関西(円/kWh)",
        "エリアプライス中国(円/kWh)",
        "エリアプライス四国(円/kWh)",
        "エリアプライス九州(円/kWh)",
        "売りブロック入札総量(kWh)",
        "売りブロック約定総量(kWh)",
        "買いブロック入札総量(kWh)",
        "買いブロック約定総量(kWh)",
    ),
    key=("market_ts_jst", "area_name"),
    not_null=("market_ts_jst", "area_name", "system_price_jpy_per_kwh"),
    ranges={
        "system_price_jpy_per_kwh": (-100.0, 500.0),
        "area_price_jpy_per_kwh": (-100.0, 500.0),
        "contracted_volume_kwh": (0.0, 1e9),
    },
    forced_encoding="cp932",
)

INTRADAY = FeedSpec(
    source_name="jepx_intraday",
    fact_table="fact_intraday_30m",
    expected_columns=(
        "年月日",
        "時刻コード",
        "始値(円/kWh)",
        "高値(円/kWh)",
        "安値(円/kWh)",
        "終値(円/kWh)",
        "平均(円/kWh)",
        "約定量合計(kWh)",
        "約定件数",
    ),
    key=("market_ts_jst",),
    not_null=("market_ts_jst", "average_price_jpy_per_kwh"),
    ranges={
        "average_price_jpy_per_kwh": (-100.0, 500.0),
        "total_contracted_volume_kwh": (0.0, 1e9),
        "contract_count": (0.0, 1e6),
    },
    forced_encoding="cp932",
)

RESERVE = FeedSpec(
    source_name="occto_reserve_ratio",
    fact_table="fact_reserve_ratio_30m",
    expected_columns=(
        "対象年月日",
        "時刻",
        "ブロックNo",
        "エリア名",
        "広域ブロック需要(MW)",
        "広域ブロック供給力(MW)",
        "広域ブロック予備力(MW)",
        "広域予備率(%)",
        "広域使用率(%)",
        "エリア需要(MW)",
        "エリア供給力(MW)",
        "エリア予備力(MW)",
    ),
    key=("market_ts_jst", "area_name"),
    not_null=("market_ts_jst", "area_name", "block_reserve_rate_pct"),
    ranges={
        "area_reserve_mw": (-50000.0, 100000.0),
        "block_reserve_rate_pct": (-100.0, 1000.0),
    },
    series_column="area_name",
)

INTERTIE = FeedSpec(
    source_name="occto_intertie",
    fact_table="fact_intertie_flow_5m",
    expected_columns=("連系線", "対象日付", "対象時刻", "潮流実績"),
    key=("market_ts_jst", "asset_code"),
    not_null=("market_ts_jst", "asset_code", "actual_flow_mw"),
    ranges={"actual_flow_mw": (-20000.0, 20000.0)},
    frequency_minutes=5,
    forced_encoding="cp932",
    series_column="asset_code",
)

TRUNK = FeedSpec(
    source_name="occto_trunk",
    fact_table="fact_trunk_flow_30m",
    expected_columns=("対象年月日", "対象エリア", "電圧", "送電線名", "潮流方向(正方向)"),
    key=("market_ts_jst", "asset_code"),
    not_null=("market_ts_jst", "asset_code", "area_name"),
    ranges={"flow_mw": (-50000.0, 50000.0)},
    forced_encoding="cp932",
    slot_pattern=r"^\d{2}:\d{2}$",
    series_column="asset_code",
)

GENERATION = FeedSpec(
    source_name="occto_generation_unit",
    fact_table="fact_generation_unit_30m",
    expected_columns=(
        "発電所コード",
        "エリア",
        "発電所名",
        "ユニット名",
        "発電方式・燃種",
        "対象日",
        "日量[kWh]",
        "更新日時",
    ),
    key=("market_ts_jst", "asset_code"),
    not_null=("market_ts_jst", "asset_code", "plant_code", "plant_name", "unit_name"),
    ranges={"generation_kwh": (0.0, 1e8), "daily_total_kwh": (0.0, 2e9)},
    slot_pattern=r"^\d{2}:\d{2}\[kWh\]$",
    series_column="asset_code",
)

FEEDS: dict[str, FeedSpec] = {spec.source_name: spec for spec in (SPOT, INTRADAY, RESERVE, INTERTIE, TRUNK, GENERATION)}

# Stored tables: name -> natural key columns; facts carry a month partition.
STAR_KEYS: dict[str, tuple[str, ...]] = {
    "source_snapshot": ("source_name", "biz_date", "raw_sha256", "raw_relpath"),
    "dim_area": ("area_code",),
    "dim_market": ("market_code",),
    "dim_asset": ("asset_type", "asset_code"),
    "fact_intertie_flow_5m": ("market_ts_jst", "asset_id"),
    "fact_trunk_flow_30m": ("market_ts_jst", "asset_id"),
    "fact_generation_unit_30m": ("market_ts_jst", "asset_id"),
    "fact_spot_30m": ("market_ts_jst", "market_id", "area_id"),
    "fact_intraday_30m": ("market_ts_jst", "market_id"),
    "fact_reserve_ratio_30m": ("market_ts_jst", "area_id"),
}

FACT_TABLES: tuple[str, ...] = tuple(name for name in STAR_KEYS if name.startswith("fact_"))

# Declared retention of raw files, snapshots and facts, in days.
RETENTION_DAYS = 3650

# Row limit of the lookup queries: default and inclusive bounds.
DEFAULT_LIMIT = 500
MAX_LIMIT = 5000
