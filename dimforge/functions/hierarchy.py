"""Parent links of prefix-coded hierarchies.

Branch codes are prefixes of their descendants, ``width`` characters per level
below a fixed root.  A code's parent is derived from the code alone, so the
whole hierarchy is one projection with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.functions.text import ColumnLike, strip


def parent_code(code: ColumnLike, root: str = "FU", root_parent: str = "00",
                width: int = 2, levels: int = 3) -> Column:
    """Parent of a stripped prefix code; the first matching rule wins.

    * the root itself has ``root_parent``;
    * a code of one level (``width`` characters) hangs off the root;
    * a code of ``k`` levels (k = 2 .. ``levels``) hangs off its first
      ``k - 1`` levels;
    * any other code hangs off its first ``levels`` levels, so longer codes may
      skip a level, and codes shorter than that (lengths 0, 1, 3, 5 with the
      defaults) are their own parent.

    Lengths count characters and the comparison with the root is
    case-sensitive.  A NULL code has a NULL parent.
    """
    d = strip(code)
    n = F.char_length(d)
    expr = F.when(d == F.lit(root), F.lit(root_parent)).when(n == width, F.lit(root))
    for k in range(2, levels + 1):
        expr = expr.when(n == width * k, F.substring(d, 1, width * (k - 1)))
    return expr.otherwise(F.substring(d, 1, width * levels))
