"""Fallback parser for grids the faster parsers reject, such as truncated or hand-written HTML.

This runs on executors. The module is pickled by value and imports nothing from the package, so
the package does not have to be installed there.
"""

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _GridCollector(HTMLParser):
    """Collects the first table with a given id as rows of cells, each a list of text fragments."""

    def __init__(self, grid_id: str):
        super().__init__()
        self.grid_id = grid_id
        self.rows = None
        self.header = []
        self.open_elements = []

    def handle_starttag(self, tag, attrs):
        content = []
        if not self.open_elements:
            if (
                tag != "table"
                or self.rows is not None
                or dict(attrs).get("id") != self.grid_id
            ):
                return
            self.rows = []
        elif tag == "tr":
            self.rows.append(content)
        elif tag == "td":
            for row in self._enclosing("tr"):
                row.append(content)
        elif tag == "th":
            if any(row is self.rows[0] for row in self._enclosing("tr")):
                self.header.append(content)
        elif tag not in ("table", "script", "style"):
            return
        self.open_elements.append((tag, content))

    def handle_endtag(self, tag):
        if self._enclosing(tag):
            while self.open_elements.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self._enclosing("script", "style"):
            for cell in self._enclosing("td", "th"):
                cell.append(data)

    def _enclosing(self, *tags):
        return [content for tag, content in self.open_elements if tag in tags]


def read_grid(html: str | None, grid_id: str | None) -> dict | None:
    """Parse the header and rows of a page's grid, or return None if the grid is not found."""
    if html is None or grid_id is None:
        return None
    collector = _GridCollector(grid_id)
    # Browsers treat "<![" as the start of a comment, but `HTMLParser` may raise on it.
    collector.feed(html.replace("<![", "<! ["))
    collector.close()
    if collector.rows is None:
        return None
    return {
        "header": ["".join(cell).strip() for cell in collector.header],
        "rows": [["".join(cell).strip() for cell in row] for row in collector.rows],
    }
