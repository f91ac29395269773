"""Grid operators: cell lookup, focal (3 × 3) terrain measures and mosaics.

A grid is a table of land cells ``(cell_row, cell_col, ...)`` plus a one-row
specification; sea and no-data cells are simply absent rows. Focal measures
send each cell's value to its 9 neighbourhood positions and regroup by
target cell, one shuffle per pass, with no per-cell Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Metres per degree of latitude, and of longitude at the equator, for cell spacing.
M_PER_DEG_LAT = 110574.0
M_PER_DEG_LON = 111320.0


@dataclass(frozen=True)
class GridSpec:
    grid_name: str
    xmin: float
    ymax: float
    xres: float
    yres: float
    nrow: int
    ncol: int
    crs: str

    @classmethod
    def from_table(cls, spec: DataFrame) -> "GridSpec":
        """Read the single specification row (a configuration table, a handful of bytes)."""
        rows = spec.limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"grid_spec must hold exactly one row, found {len(rows)}")
        r = rows[0]
        return cls(r.grid_name, r.xmin, r.ymax, r.xres, r.yres, int(r.nrow), int(r.ncol), r.crs)

    def col_of(self, lon) -> F.Column:
        return F.floor((F.col(lon) - F.lit(self.xmin)) / F.lit(self.xres)).cast("int")

    def row_of(self, lat) -> F.Column:
        return F.floor((F.lit(self.ymax) - F.col(lat)) / F.lit(self.yres)).cast("int")


def sample_grid(points: DataFrame, cells: DataFrame, spec: GridSpec, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Attach the containing land cell's columns to each point; points on no cell drop out."""
    p = points.withColumn("_row", spec.row_of(lat)).withColumn("_col", spec.col_of(lon))
    c = cells.withColumnRenamed("cell_row", "_row").withColumnRenamed("cell_col", "_col")
    for name in ("lon", "lat"):
        if name in c.columns:
            c = c.withColumnRenamed(name, f"cell_{name}")
    return p.join(c, ["_row", "_col"]).drop("_row", "_col")


def month_value(clim: str, month_col) -> F.Column:
    """Element of a 12-value climatology array for a calendar month (1 = January)."""
    m = month_col if isinstance(month_col, F.Column) else F.lit(month_col)
    return F.element_at(F.col(clim), m.cast("int"))


def _neighbourhoods(surface: DataFrame, keys: list[str], value: str, carry: tuple[str, ...] = (), complete: bool = True) -> DataFrame:
    """Per cell: the 9 values n0..n8 of its 3 × 3 neighbourhood, row by row from the north-west.

    Two windows do it without copying cells: one along each grid row picks
    the west and east neighbours, one along each grid column then picks the
    rows above and below; a neighbour counts only if it lies exactly one cell
    away. Each window holds one grid row or column. With ``complete`` only
    cells whose 9 values all exist are kept; otherwise missing values are NULL.
    """
    along_row = Window.partitionBy(*keys, "cell_row").orderBy("cell_col")
    along_col = Window.partitionBy(*keys, "cell_col").orderBy("cell_row")

    def beside(w, pos, step, offset):
        near = F.lag(pos, offset).over(w) if offset > 0 else F.lead(pos, -offset).over(w)
        val = F.lag("_v", offset).over(w) if offset > 0 else F.lead("_v", -offset).over(w)
        return F.when(near == F.col(pos) - step, val)

    rows = surface.select(*keys, "cell_row", "cell_col", *carry, F.col(value).alias("_v"))
    rows = rows.select(
        "*",
        F.struct(beside(along_row, "cell_col", 1, 1).alias("w"), F.col("_v").alias("c"), beside(along_row, "cell_col", -1, -1).alias("e")).alias("_t"),
    )
    above = F.when(F.lag("cell_row").over(along_col) == F.col("cell_row") - 1, F.lag("_t").over(along_col))
    below = F.when(F.lead("cell_row").over(along_col) == F.col("cell_row") + 1, F.lead("_t").over(along_col))
    rows = rows.select(*keys, "cell_row", "cell_col", *carry, above.alias("_a"), "_t", below.alias("_b"))
    cells = [F.col(f"{t}.{p}") for t in ("_a", "_t", "_b") for p in ("w", "c", "e")]
    out = rows.select(*keys, "cell_row", "cell_col", *carry, *[c.alias(f"n{i}") for i, c in enumerate(cells)])
    if complete:
        out = out.where(F.greatest(*[F.col(f"n{i}").isNull().cast("int") for i in range(9)]) == 0)
    return out


def _horn_slope(lat_col: F.Column, spec: GridSpec) -> F.Column:
    a, b, c, d, e, f, g, h, i = [F.col(f"n{k}") for k in range(9)]
    dx = F.lit(spec.xres * M_PER_DEG_LON) * F.cos(F.radians(lat_col))
    dy = F.lit(spec.yres * M_PER_DEG_LAT)
    p = ((c + 2 * f + i) - (a + 2 * d + g)) / (8 * dx)
    q = ((g + 2 * h + i) - (a + 2 * b + c)) / (8 * dy)
    return F.degrees(F.atan(F.sqrt(p * p + q * q)))


def terrain(surface: DataFrame, spec: GridSpec, keys: list[str] | None = None, value: str = "v") -> DataFrame:
    """Slope (Horn, degrees), roughness, TRI and curvature over 3 × 3 neighbourhoods.

    ``surface``: ``keys, cell_row, cell_col, lat, value``. Cells whose 8
    neighbours are not all present are left out; curvature (the slope of the
    slope surface) is NULL unless all 8 neighbours have a slope.
    """
    keys = keys or []
    nb = _neighbourhoods(surface, keys, value, carry=("lat",))
    vals = [F.col(f"n{k}") for k in range(9)]
    e = F.col("n4")
    tri = sum((F.abs(v - e) for k, v in enumerate(vals) if k != 4), F.lit(0.0)) / 8.0
    first = nb.select(
        *keys,
        "cell_row",
        "cell_col",
        "lat",
        _horn_slope(F.col("lat"), spec).alias("slope_deg"),
        (F.greatest(*vals) - F.least(*vals)).alias("roughness"),
        tri.alias("tri"),
    )
    # Curvature: the Horn slope of the slope surface, NULL where a neighbour has no slope.
    curv = _neighbourhoods(first, keys, "slope_deg", carry=("lat", "slope_deg", "roughness", "tri"), complete=False)
    return curv.select(
        *keys, "cell_row", "cell_col", "slope_deg", "roughness", "tri", _horn_slope(F.col("lat"), spec).alias("curvature")
    )


def mosaic(layers: DataFrame, spec: GridSpec, keys: list[str] | None = None, value: str = "value") -> DataFrame:
    """One statewide layer from per-region layers; overlapping positions take the maximum."""
    keys = keys or []
    g = layers.groupBy(*keys, "cell_row", "cell_col").agg(
        F.max(value).alias("value"), F.countDistinct("region").cast("int").alias("n_regions")
    )
    cell_id = (F.col("cell_row").cast("long") * F.lit(spec.ncol) + F.col("cell_col")).alias("cell_id")
    return g.select(*keys, "cell_row", "cell_col", cell_id, "value", "n_regions")
