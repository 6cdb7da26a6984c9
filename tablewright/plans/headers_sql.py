"""Reference SQL (DuckDB dialect) for classifying source files."""

from __future__ import annotations

from tablewright.operators.corpus import COMMENT_STYLES, SKIPPED_NAMES

_NAME = "regexp_extract(path, '[^/]*$')"
_STYLE = "CASE WHEN lower(" + _NAME + ") = 'dockerfile' THEN '" + COMMENT_STYLES[0][1] + "' " + " ".join(
    "WHEN suffix(" + _NAME + ", '" + sfx + "') THEN '" + sty.replace("'", "''") + "'" for sfx, sty in COMMENT_STYLES
) + " END"

CLASSIFY_FILES_SQL = f"""
SELECT path, route, CASE WHEN route = 'text' THEN style END AS style FROM (
  SELECT path, {_STYLE} AS style,
         CASE WHEN {_NAME} IN ({", ".join("'" + n + "'" for n in SKIPPED_NAMES)}) THEN 'skip'
              WHEN suffix({_NAME}, '.ipynb') THEN 'notebook'
              WHEN ({_STYLE}) IS NOT NULL THEN 'text' ELSE 'skip' END AS route
  FROM source_files
)
"""

ORACLES = {"classify_files": CLASSIFY_FILES_SQL}
