"""What the corpus operators share: intermediate tables in the shared checkpoint folder, and words."""

from __future__ import annotations

from capflow.session import shared_folder, written

__all__ = ["WORD", "shared_folder", "written"]

# A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
