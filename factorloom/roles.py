"""Column roles in a stock panel: identifiers, factors and targets."""

from dataclasses import dataclass

# Maps the standard name of each of the 18 valuation, growth, quality and trading factors to its Chinese header.
FACTOR_HEADERS = {
    "turnover_rel_vol": "换手率相对波动率",
    "pb_ratio": "市净率",
    "pcf_ratio": "市现率",
    "pe_ratio": "市盈率",
    "ps_ratio": "市销率",
    "pct_change": "涨跌幅",
    "net_profit_growth": "净利润增速",
    "roe": "净资产收益率",
    "op_profit_growth": "营业利润增速",
    "revenue_growth": "营业收入增速",
    "swing_index": "累计振动升降指标技术",
    "equity_ratio": "股东权益比率",
    "cash_recovery": "资金现金回收率",
    "volume_vol": "交易量波动率",
    "volume": "成交量",
    "amplitude": "振幅",
    "turnover": "换手率",
    "market_value": "市值",
}
FACTORS = tuple(FACTOR_HEADERS)
CHINESE_FACTORS = tuple(FACTOR_HEADERS.values())

# Maps each forecast horizon to the panel column that holds its realised return.
HORIZON_TARGETS = {"1M": "ret_1m", "3M": "ret_3m", "5M": "ret_5m", "10M": "ret_10m"}
TARGETS = tuple(HORIZON_TARGETS.values())
DEFAULT_TARGET = HORIZON_TARGETS["1M"]


@dataclass(frozen=True)
class PanelRoles:
    """Column names of a panel. ``row_id`` is optional and increases with export time."""

    date: str = "trade_date"
    instrument: str = "instrument"
    industry: str = "industry"
    market_value: str = "market_value"
    targets: tuple[str, ...] = TARGETS
    row_id: str | None = "row_id"

    @property
    def key(self) -> list[str]:
        """The columns that should uniquely identify an observation."""
        return [self.date, self.instrument]

    @property
    def identifiers(self) -> list[str]:
        """The row id column, if any, followed by the key columns."""
        return [self.row_id, *self.key] if self.row_id else self.key


STANDARD_ROLES = PanelRoles()

# Column names of panels exported with Chinese headers.
CHINESE_ROLES = PanelRoles(
    date="datetime",
    industry="行业",
    market_value="市值",
    targets=tuple(HORIZON_TARGETS),
    row_id=None,
)
