"""Dependency graph, tags and build selectors for the warehouse models."""

from __future__ import annotations

from collections.abc import Iterable

from spokehouse.marts import dimensions, facts
from spokehouse.staging.models import STAGING_MODELS, STG_INFORMATION, STG_STATUS
from spokehouse.vault.models import CORE_MODELS, SAT_STATUS

VAULT_MODELS = (*CORE_MODELS, SAT_STATUS)

# Maps each model, in build order, to its direct dependencies.
DEPENDENCIES: dict[str, set[str]] = {
    **{
        name: {STG_INFORMATION} if name == STG_STATUS else set()
        for name in STAGING_MODELS
    },
    **{model.name: {model.source} for model in VAULT_MODELS},
    dimensions.DIM_REGION: {model.name for model in dimensions.REGION_INPUTS},
    dimensions.DIM_STATION: {model.name for model in dimensions.STATION_INPUTS},
    facts.FCT_TRIPS: {
        dimensions.DIM_STATION,
        *(model.name for model in facts.TRIP_INPUTS),
    },
}

VIEWS = (*STAGING_MODELS, facts.FCT_TRIPS)
DEFAULT_MODELS = tuple(name for name in DEPENDENCIES if name != SAT_STATUS.name)

# Tags by model name prefix.
_TAGS = {
    "stg": ("staging",),
    "hub": ("vault", "hub"),
    "link": ("vault", "link"),
    "sat": ("vault", "sat"),
    "dim": ("mart", "dim"),
    "fct": ("mart", "fact"),
}


def get_tags(model: str) -> tuple[str, ...]:
    return _TAGS[model.partition("_")[0]]


def ancestors(model: str) -> set[str]:
    """Return a model's direct and transitive dependencies."""
    return DEPENDENCIES[model].union(*map(ancestors, DEPENDENCIES[model]))


def get_raw_sources(model: str) -> set[str]:
    """Return the raw tables that a model depends on, directly or transitively."""
    return {
        STAGING_MODELS[name]
        for name in {model, *ancestors(model)}
        if name in STAGING_MODELS
    }


def select_models(
    selectors: Iterable[str], among: Iterable[str] = DEFAULT_MODELS
) -> list[str]:
    """Return the models matched by any selector, in build order.

    A selector is a model name or `tag:T`. A leading `+` adds all upstream models, and a trailing `+` all downstream
    models. Tags and the trailing `+` only match models in `among`. Raises ValueError if a selector matches nothing.
    """
    among, selected = set(among), set()
    for selector in selectors:
        base_selector = selector.removeprefix("+").removesuffix("+")
        matches = {
            name
            for name in among
            if base_selector in (f"tag:{tag}" for tag in get_tags(name))
        } | ({base_selector} & DEPENDENCIES.keys())
        if not matches:
            raise ValueError(f"The selector {selector!r} matches no model")
        selected |= matches
        if selector.startswith("+"):
            selected = selected.union(*map(ancestors, matches))
        if selector.endswith("+"):
            selected |= {name for name in among if ancestors(name) & matches}
    return [name for name in DEPENDENCIES if name in selected]


UPSTREAM = {name: ancestors(name) & STAGING_MODELS.keys() for name in DEPENDENCIES}
"""Maps each model, in build order, to the staging models it depends on, directly or transitively."""
