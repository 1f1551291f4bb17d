"""Column expressions used by the jobs: text handling and path handling."""

from sparkworks.functions.paths import (ancestors, folder_of, folders_between, is_at_or_under,
                                        name_of, qualify, rebase, strip_trailing_slash)
from sparkworks.functions.text import (first_line, is_blank, null_if_empty, split_drop_trailing,
                                       strict_long, strip_bom, utf8_bytes, utf8_text,
                                       whitespace_tokens)

__all__ = ["ancestors", "first_line", "folder_of", "folders_between", "is_at_or_under",
           "is_blank", "name_of", "null_if_empty", "qualify", "rebase", "split_drop_trailing",
           "strict_long", "strip_bom", "strip_trailing_slash", "utf8_bytes", "utf8_text",
           "whitespace_tokens"]
