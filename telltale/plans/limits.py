"""Size thresholds for choosing between query plans. Each is a session config, and none affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of a table embedded in a query plan. Larger tables are written to shared storage and joined.
LOCAL_ROWS = Limit("spark.telltale.localRows", 100_000)
# Maximum rows of a broadcast table. Larger tables use a shuffle join.
BROADCAST_ROWS = Limit("spark.telltale.broadcastRows", 1_000_000)
# Maximum itemsets counted in one scan of the baskets. More itemsets require more scans.
PANEL_SETS = Limit("spark.telltale.panelSets", 512)
# Maximum bytes per block of itemsets broadcast for recounting. Each additional block requires another scan.
BLOCK_SET_BYTES = Limit("spark.telltale.blockSetBytes", 2**20)
# Maximum feature occurrences in a split searched by a single task. Larger splits use the whole cluster.
TASK_OCCURRENCES = Limit("spark.telltale.taskOccurrences", 4_000_000)
# Maximum features in a single task's contingency table, which has at most 2 ** bits rows.
TABLE_BITS = Limit("spark.telltale.tableBits", 20)
# Maximum cells for which feature counts are always aggregated map-side. Above this, small cells are shuffled first.
FEW_CELLS = Limit("spark.telltale.fewCells", 50_000)
# Maximum baskets in a cell shuffled to a single task. Larger cells are counted in their existing partitions.
SMALL_CELL_BASKETS = Limit("spark.telltale.smallCellBaskets", 20_000)
# Baskets from small cells counted per task. More baskets require more tasks.
TASK_BASKETS = Limit("spark.telltale.taskBaskets", 50_000)
# Maximum features per row when aggregating (basket, item) pairs into baskets. Longer baskets span multiple rows.
PIECE_FEATURES = Limit("spark.telltale.pieceFeatures", 262_144)
