"""Run one job from the command line.

    spark-submit --py-files matchcast.zip matchcast/__main__.py pair_profile_all_pairs /data/football --out /data/out/profiles
    python -m matchcast forecast_requested_pairs /data/football --show 20
    python -m matchcast forecast_single_pair /data/football --set "home=Club A" --set "away=Club B" --set models_root=/data/models

The job's result is written as Parquet to ``--out`` (refusing to overwrite) or
shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchcast.plans import (
    club_names, drift, forecasting, history, ingest, modeling, refresh, replay, score_lines, seasons, stored_profiles,
    tuning, versions,
)


def jobs() -> dict:
    """Every job of the plans modules: public functions of (spark, folder)
    that return a DataFrame."""
    found = {}
    for module in (history, modeling, forecasting, ingest, seasons, versions, club_names,
                   refresh, stored_profiles, replay, tuning, drift, score_lines):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and list(sig.parameters)[:2] == ["spark", "folder"]
                    and not name.startswith("_") and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


#: How a setting's text becomes an argument, by the start of the parameter's annotation.
READ = {"str": str, "float": float, "int": int, "bool": lambda text: {"true": True, "false": False}[text.lower()]}


def settings(job: Callable, given: list[str]) -> dict[str, object]:
    """NAME=VALUE texts as arguments for those parameters of ``job`` that take text, a number, or true or false."""
    kinds = {n: str(p.annotation).split(" ")[0] for n, p in inspect.signature(job).parameters.items() if n != "folder"}
    readers = {n: READ[kind] for n, kind in kinds.items() if kind in READ}
    found = dict(text.partition("=")[::2] for text in given)
    if unknown := set(found) - set(readers):
        raise SystemExit(f"no such setting: {', '.join(sorted(unknown))}; this job takes {', '.join(sorted(readers)) or 'none'}")
    try:
        return {name: readers[name](text) for name, text in found.items()}
    except (KeyError, ValueError):
        raise SystemExit(f"a setting has a value of the wrong kind: {' '.join(given)}") from None


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="matchcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding match_history, season_lines and fixture_requests")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="given",
                        help="a setting of the job, such as home, away, model_name, models_root or table_path")
    args = parser.parse_args(argv)
    chosen = settings(available[args.job], args.given)
    # A batch run needs no web UI; it opens no port for one.
    spark = (SparkSession.builder.appName(f"matchcast {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = available[args.job](spark, args.folder, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
