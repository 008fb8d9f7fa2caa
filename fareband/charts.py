"""SVG charts for the preparation job, rendered from small aggregates computed in Spark."""

from collections.abc import Iterable, Sequence
from xml.etree.ElementTree import Element, SubElement, tostring

from pyspark.sql import Row

_BLUE, _RED = "#256abf", "#c2402f"
_MARGIN = 60


def histogram_svg(bins: Sequence[Row], band_boundaries: Iterable[float]) -> str:
    """Render one bar per ``histogram`` row, with a dashed line at each band boundary."""
    width, height = 700, 300
    baseline = _MARGIN + height
    chart = _create_svg(
        width + 2 * _MARGIN,
        baseline + _MARGIN,
        "Offers by price; dashed lines are the band limits",
    )
    low = min((b.bin_low for b in bins), default=0)
    high = max((b.bin_high for b in bins), default=0)
    max_count = max((b.n for b in bins), default=0)

    def price_to_x(price: float) -> float:
        return _MARGIN + width * (price - low) / ((high - low) or 1)

    for row in bins:
        left = price_to_x(row.bin_low)
        bar_height = height * row.n / max_count
        bar = _add_element(
            chart,
            "rect",
            x=left + 1,
            y=baseline - bar_height,
            width=width / len(bins) - 2,
            height=bar_height,
            fill=_BLUE,
        )
        _add_element(
            bar, "title", f"{row.bin_low:.2f} to {row.bin_high:.2f}: {row.n:,} offers"
        )
    for x in map(price_to_x, band_boundaries):
        _add_element(
            chart,
            "line",
            x1=x,
            x2=x,
            y1=_MARGIN,
            y2=baseline,
            stroke=_RED,
            stroke_dasharray="4 3",
        )
    for price in (low + (high - low) * tick / 5 for tick in range(6)):
        _add_element(
            chart,
            "text",
            f"{price:.4g}",
            x=price_to_x(price),
            y=baseline + 20,
            text_anchor="middle",
        )
    _add_element(
        chart,
        "text",
        f"{max_count:,} offers in the fullest bin",
        x=_MARGIN,
        y=_MARGIN - 8,
    )
    return tostring(chart, encoding="unicode")


def heat_map_svg(cells: Iterable[Row], columns: Sequence[str]) -> str:
    """Render one cell per ``correlation_matrix`` row: blue if positive, red if negative, darker if stronger."""
    cell_size, left = 110, 2 * _MARGIN
    grid_size = cell_size * len(columns)
    chart = _create_svg(
        left + grid_size + _MARGIN, grid_size + 2 * _MARGIN, "Pearson correlation"
    )
    for cell in cells:
        x = left + cell_size * columns.index(cell.column_b)
        y = _MARGIN + cell_size * columns.index(cell.column_a)
        r = cell.r or 0.0
        fill = _BLUE if r > 0 else _RED
        text_colour = "white" if abs(r) > 0.75 else "black"
        _add_element(
            chart,
            "rect",
            x=x + 1,
            y=y + 1,
            width=cell_size - 2,
            height=cell_size - 2,
            fill=fill,
            fill_opacity=abs(r),
        )
        label = "undefined" if cell.r is None else f"{r:.3f}"
        _add_element(
            chart,
            "text",
            label,
            x=x + cell_size / 2,
            y=y + cell_size / 2,
            text_anchor="middle",
            fill=text_colour,
        )
    for index, column in enumerate(columns):
        centre = cell_size * (index + 0.5)
        _add_element(
            chart, "text", column, x=left - 8, y=_MARGIN + centre, text_anchor="end"
        )
        _add_element(
            chart,
            "text",
            column,
            x=left + centre,
            y=_MARGIN + grid_size + 20,
            text_anchor="middle",
        )
    return tostring(chart, encoding="unicode")


def _create_svg(width: int, height: int, title: str) -> Element:
    style = "font: 12px sans-serif; background: white"
    chart = Element(
        "svg",
        xmlns="http://www.w3.org/2000/svg",
        viewBox=f"0 0 {width} {height}",
        style=style,
    )
    _add_element(
        chart, "text", title, x=width / 2, y=28, text_anchor="middle", font_size=16
    )
    return chart


def _add_element(
    parent: Element, tag: str, text: str | None = None, **attributes: float | str
) -> Element:
    element = SubElement(
        parent,
        tag,
        {name.replace("_", "-"): str(value) for name, value in attributes.items()},
    )
    element.text = text
    return element
