"""Per-agency deployment settings."""

from collections.abc import Sequence
from dataclasses import dataclass

from staymart.functions.contacts import STAFF_EMAIL_FRAGMENTS


@dataclass(frozen=True)
class Settings:
    """Deployment settings, which should be identical for all jobs that share a warehouse.

    Emails containing any of ``blocked_email_fragments`` are not used to identify guests. Leads from
    ``website_sources`` are relabelled as direct website leads. Each layer is exposed to SQL
    as ``<catalog_prefix><layer>``. If ``quarantine`` is enabled, loads retain rejected records.
    """

    blocked_email_fragments: Sequence[str] = STAFF_EMAIL_FRAGMENTS
    website_sources: Sequence[str] = ("PLATFORM_API",)
    catalog_prefix: str = ""
    quarantine: bool = False

    @property
    def rules(self) -> dict[str, list[str]]:
        """The settings that affect model output."""
        return {
            name: list(getattr(self, name))
            for name in ("blocked_email_fragments", "website_sources")
        }
