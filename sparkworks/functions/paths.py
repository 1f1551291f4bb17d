"""Column expressions on URI path text: normalising, splitting, rebasing,
containment and ancestors.  No decoding is done: '%', '+' and spaces stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare root: "/" or "scheme://authority/".
_BARE_ROOT = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?/$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_slash(path) -> Column:
    """Drop one trailing '/' unless the path is a bare root."""
    p = _col(path)
    return F.when(p.rlike(_BARE_ROOT), p).otherwise(F.regexp_replace(p, "/$", ""))


def strip_trailing_slash_text(path: str) -> str:
    import re
    return path if re.match(_BARE_ROOT, path) else (path[:-1] if path.endswith("/") else path)


def name_of(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = _col(path)
    return F.substring(p, F.lit(1), F.length(p) - F.length(name_of(p)) - F.lit(1))


def _below(root: str) -> str:
    """What every path below ``root`` starts with; a bare root has its '/'."""
    return root if root.endswith("/") else root + "/"


def is_at_or_under(path, root: str) -> Column:
    """Whether ``path`` equals ``root`` or lies below it."""
    p = _col(path)
    return (p == F.lit(root)) | p.startswith(_below(root))


def uri_is_under(child, parent: str) -> Column:
    """Whether URI ``child`` is at or below URI ``parent``.  Both need a scheme
    and an absolute path; a relative one is an error, not false."""
    import re
    absolute = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?/"
    if not re.match(absolute, parent):
        raise ValueError(f"not an absolute URI: {parent}")
    c = _col(child)
    return (F.when(c.rlike(absolute), is_at_or_under(strip_trailing_slash(c), strip_trailing_slash_text(parent)))
            .when(c.isNotNull(), F.raise_error(F.concat(F.lit("not an absolute URI: "), c)).cast("boolean")))


def rebase(path, src_root: str, dst_root: str) -> Column:
    """Rebase a path from the parent of ``src_root``: copying ``/a/src`` to
    ``/b`` sends ``/a/src/x`` to ``/b/src/x``.  Only a bare root ends in '/';
    as a source it has no name, so its entries go straight below
    ``dst_root``."""
    src_name = src_root.rsplit("/", 1)[-1]
    return strip_trailing_slash(F.concat(F.lit(_below(dst_root) + src_name),
                                         F.substring(_col(path), len(src_root) + 1, 1 << 30)))


def ancestors(path) -> Column:
    """Every proper prefix of ``path`` that ends just before a '/'.  A path
    ``P`` lies below folder ``F`` exactly when ``F`` is one of them."""
    segs = F.split(_col(path), "/", -1)
    n = F.size(segs)
    return F.when(n > 1, F.transform(F.sequence(F.lit(1), n - 1),
                                     lambda i: F.array_join(F.slice(segs, 1, i), "/"))
                  ).otherwise(F.array().cast("array<string>"))


def folders_between(path, root: str, include_self) -> Column:
    """Folders strictly below ``root`` on the way to ``path`` (which lies
    below ``root``), plus ``path`` itself where ``include_self`` holds; each
    as a struct (dir, depth) with depth counted in segments after ``root``."""
    p = _col(path)
    top = _below(root)
    rel = F.substring(p, len(top) + 1, 1 << 30)
    segs = F.split(rel, "/", -1)
    last = F.when(include_self, F.size(segs)).otherwise(F.size(segs) - 1)
    return F.when(last >= 1, F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.struct(F.concat(F.lit(top), F.array_join(F.slice(segs, 1, i), "/")).alias("dir"),
                           i.cast("int").alias("depth")))
    ).otherwise(F.array().cast("array<struct<dir:string,depth:int>>"))


def qualify(path, default_fs: str, cwd: str) -> Column:
    """Add a missing scheme and working folder: paths without a scheme lie on
    ``default_fs``, relative ones below its folder ``cwd``."""
    p = _col(path)
    host = default_fs.rstrip("/")
    return (F.when(p.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), p)
            .when(p.startswith("/"), F.concat(F.lit(host), p))
            .otherwise(F.concat(F.lit(f"{host}{cwd.rstrip('/')}/"), p)))
