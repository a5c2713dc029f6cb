"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from softrec.config import DEFAULTS, SELECTION_METRICS, Config, override
from softrec.plans import ingest, segments, serve, train
from softrec.plans.artifacts import PRODUCTION_MODEL, Artifacts, Clustering
from softrec.plans.end_to_end import run_end_to_end
from softrec.plans.evaluate import evaluate
from softrec.plans.preprocess import preprocess
from softrec.plans.publish import publish_changes
from softrec.plans.recommend import StoredLists, recommend_all_users
from softrec.plans.registry import APPROVED, REJECTED, Registry
from softrec.plans.release import RELEASE_DEFAULTS, release
from softrec.runtime import build_session
from softrec.sources.inputs import Inputs
from softrec.sources.schemas import REQUEST_OPTIONS, SCHEMAS
from softrec.streaming.calls import monitor_traffic, score_calls
from softrec.streaming.invoices import track_demand, track_profiles
from softrec.streaming.products import OnlineMixture, assign_changes
from softrec.streaming.runner import Trigger

_GRID_SETTINGS = {
    **dict.fromkeys(
        ("n_components_min", "n_components_max", "max_iter", "n_init", "seed"), int
    ),
    **dict.fromkeys(("covariance_types", "selection_metric"), str),
}
# The settings that can be overridden by an option of the same name, by section, with the option's type.
_SETTINGS = {
    "features": dict.fromkeys(
        ("numeric_features", "categorical_features", "price_bins", "price_labels"), str
    ),
    "training": _GRID_SETTINGS,
    "segments": _GRID_SETTINGS,
    "evaluation": {"silhouette_sample_limit": int, "baseline_bic": float},
    "batch": {"top_n": int, "min_n": int, "strategy": str},
}
_PYTHON_TYPES = {"int": int, "double": float, "string": str}


@dataclass(frozen=True)
class _Run:
    """What a subcommand works with."""

    inputs: Inputs
    config: Config
    args: argparse.Namespace

    @property
    def output(self) -> str:
        return self.args.output

    def clustering(self) -> Clustering:
        if self.args.artifacts:
            return Artifacts(self.inputs.spark, self.args.artifacts).load_clustering()
        return Clustering.from_saved(self.inputs, self.args.model, self.config.features)

    def service(self) -> serve.Service:
        return serve.Service(self.inputs, self.clustering(), self.config.recommendation)

    def segment_model(self) -> segments.SegmentModel:
        return segments.SegmentModel.load(self.inputs.spark, self.args.segment_model)

    def registry(self) -> Registry:
        return Registry(self.inputs.spark, self.args.registry)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Options take priority over the settings file, and that over the defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("softrec").setLevel(logging.INFO)

    config = RELEASE_DEFAULTS if args.job is _release else DEFAULTS
    config = config.load(args.config) if args.config else config
    options = {
        section: {name: getattr(args, name) for name in _SETTINGS[section]}
        for section in args.sections
    }
    config = override(config, **options)
    inputs = Inputs(
        build_session(),
        args.data,
        config.inputs,
        **{table: getattr(args, table) for table in SCHEMAS},
    )
    if args.with_uploads:
        inputs = ingest.with_uploads(inputs, args.with_uploads)
    result = args.job(_Run(inputs, config, args))
    if result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))


def _preprocess(run: _Run) -> dict[str, Any]:
    """Validate the inputs, and write engineered products, feature vectors and encoder."""
    encoded = preprocess(run.inputs, run.output, run.config.features)
    return {"n_products": encoded.count, "n_features": encoded.encoder.width}


def _train(run: _Run) -> dict[str, Any]:
    """Preprocess, search the grid of mixtures, and save the best one."""
    return train.train(run.inputs, run.output, run.config).best_params()


def _cluster(run: _Run) -> None:
    """Cluster the catalogue with a saved model, and write an artifact folder."""
    Artifacts(run.inputs.spark, run.output).save_clustering(run.clustering())


def _evaluate(run: _Run) -> dict[str, Any]:
    """Measure a model on the catalogue, and write the report."""
    return evaluate(
        run.clustering(), run.output, run.config.evaluation.silhouette_sample_limit
    )


def _recommend(run: _Run) -> dict[str, Any]:
    """Print the response to a single request."""
    return run.service().respond(
        run.args.user_id, **{name: getattr(run.args, name) for name in REQUEST_OPTIONS}
    )


def _recommend_requests(run: _Run) -> None:
    """Answer the table of queued requests."""
    serve.recommend_requests(
        run.service(), serve.queued_requests(run.inputs), run.output
    )


def _recommend_all(run: _Run) -> dict[str, Any]:
    """Export every user's best unbought products as CSV."""
    return recommend_all_users(
        run.inputs, run.clustering(), run.output, run.config
    ).totals()


def _refresh(run: _Run) -> None:
    """Update the stored lists of the users who have new invoices."""
    StoredLists(
        run.inputs, run.clustering().catalogue(), run.output, run.config.recommendation
    ).refresh(run.args.since)


def _serve(run: _Run) -> None:
    """Answer the table of raw endpoint calls."""
    serve.serve_calls(run.service(), run.inputs.read("endpoint_calls"), run.output)


def _run(run: _Run) -> dict[str, Any] | None:
    """Train, evaluate, and answer the queued requests."""
    return run_end_to_end(
        run.inputs,
        run.output,
        run.config,
        run.args.skip_training,
        run.args.skip_evaluation,
    ).report


def _release(run: _Run) -> dict[str, Any]:
    """Preprocess, train, evaluate, gate and export, reusing the stages that are up to date."""
    outcome = release(run.inputs, run.output, run.config, reuse=not run.args.no_reuse)
    decision = outcome.decision
    return {
        "model": decision.model.name,
        "registered": decision.accepted,
        "total_rows": outcome.total_rows,
    }


def _approve(run: _Run) -> None:
    """Let a registered model serve."""
    run.registry().review(run.args.name, APPROVED, run.args.at)


def _reject(run: _Run) -> None:
    """Take a registered model out of service, which brings back the one approved before it."""
    run.registry().review(run.args.name, REJECTED, run.args.at)


def _serve_registry(run: _Run) -> None:
    """Answer each queued request with the model that was approved at its time."""
    serve.serve_from_registry(
        run.inputs, run.registry(), run.output, run.config.recommendation
    )


def _segment_users(run: _Run) -> None:
    """Cluster the customers into a fixed number of segments by recency, frequency and spend."""
    segments.segment_users(
        run.inputs, run.output, run.args.n_segments, run.config.segments
    )


def _train_segments(run: _Run) -> dict[str, Any]:
    """Choose the number of customer segments, and save the scaling and the model."""
    return segments.train_segments(
        run.inputs, run.output, run.config.segments
    ).best_params()


def _assign_segments(run: _Run) -> None:
    """Assign today's customers with a saved segment model."""
    segments.assign_segments(run.inputs, run.segment_model(), run.output)


def _profile_segments(run: _Run) -> None:
    """Report each customer segment's size, spending, top products and separation."""
    segments.profile_segments(run.inputs, run.segment_model(), run.output)


def _recommend_by_segment(run: _Run) -> None:
    """Export for every user the unbought products that most of their segment bought."""
    segments.recommend_by_segment(
        run.inputs, run.segment_model(), run.output, run.args.top_n
    )


def _load_uploads(run: _Run) -> None:
    """Check the uploaded CSV files, and load those that are new."""
    ingest.load_all_uploads(run.inputs, run.output)


def _merge_changes(run: _Run) -> None:
    """Apply the catalogue edits to the product export."""
    ingest.merge_changes(run.inputs, run.output)


def _publish_changes(run: _Run) -> None:
    """Apply the catalogue edits, rescore everybody, and write how the stored lists changed."""
    publish_changes(
        run.inputs, run.clustering().model, run.output, run.config.recommendation
    )


_STREAMS: dict[str, Callable[[_Run, Trigger], Any]] = {
    "calls": lambda run, trigger: score_calls(
        run.inputs, run.service(), run.output, trigger
    ),
    "traffic": lambda run, trigger: monitor_traffic(
        run.inputs, run.output, trigger, run.config.recommendation
    ),
    "profiles": lambda run, trigger: track_profiles(
        run.inputs, run.clustering().catalogue(), run.output, trigger
    ),
    "demand": lambda run, trigger: track_demand(
        run.inputs, run.clustering().catalogue(), run.output, trigger
    ),
    "assignments": lambda run, trigger: assign_changes(
        run.inputs, run.clustering().model, run.output, trigger
    ),
    "mixture": lambda run, trigger: OnlineMixture(
        run.inputs, run.clustering().model, run.output
    ).follow(trigger),
}


def _stream(run: _Run) -> None:
    """Start or resume a streaming job."""
    _STREAMS[run.args.name](run, Trigger(run.args.interval, run.args.files_per_batch))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "softrec", description="Product recommendations from soft clusters, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable[[_Run], Any],
        *sections: str,
        model: bool = False,
        output: bool = True,
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        sub.set_defaults(job=job, sections=sections)
        sub.add_argument("--config", help="a YAML or JSON settings file")
        if output:
            sub.add_argument("--output", required=True, help="the folder to write to")
        if model:
            source = sub.add_mutually_exclusive_group()
            source.add_argument(
                "--artifacts", help="an artifact folder that training wrote"
            )
            source.add_argument(
                "--model",
                default=PRODUCTION_MODEL,
                help="the name of a row of saved_models",
            )
        tables = sub.add_argument_group("input tables")
        tables.add_argument(
            "--data", help="a folder with <table>.parquet or <table>.csv"
        )
        tables.add_argument(
            "--with-uploads",
            metavar="FOLDER",
            help="add the good records that load-uploads put there",
        )
        for table in SCHEMAS:
            tables.add_argument(_to_cli_flag(table), metavar="PATH")
        for section in sections:
            group = sub.add_argument_group(
                f"{section} settings", "Lists are separated by commas."
            )
            for name, kind in _SETTINGS[section].items():
                choices = SELECTION_METRICS if name == "selection_metric" else None
                group.add_argument(_to_cli_flag(name), type=kind, choices=choices)
        return sub

    command(_preprocess, "features")
    command(_train, "features", "training")
    command(_cluster, model=True)
    command(_evaluate, "evaluation", model=True)
    single = command(_recommend, model=True, output=False)
    single.add_argument("--user-id", required=True)
    for name, data_type in REQUEST_OPTIONS.items():
        single.add_argument(_to_cli_flag(name), type=_PYTHON_TYPES[data_type])
    command(_recommend_requests, model=True)
    command(_recommend_all, "batch", model=True)
    refresh = command(_refresh, model=True)
    refresh.add_argument(
        "--since", required=True, type=_instant, help="UTC unless it has an offset"
    )
    command(_serve, model=True)
    whole = command(_run, "features", "training", "evaluation")
    whole.add_argument(
        "--skip-training",
        action="store_true",
        help="use the artifacts of an earlier run",
    )
    whole.add_argument("--skip-evaluation", action="store_true")
    gated = command(_release, "features", "training", "evaluation", "batch")
    gated.add_argument(
        "--no-reuse", action="store_true", help="run finished stages again"
    )
    for job in (_approve, _reject, _serve_registry):
        registered = command(job, output=job is _serve_registry)
        registered.add_argument(
            "--registry",
            required=True,
            help="the folder of the registry, as release writes it",
        )
        if job is not _serve_registry:
            registered.add_argument(
                "name", help="the name or the model_id of a registered model"
            )
            registered.add_argument(
                "--at", type=_instant, default=datetime.now(UTC), help="by default now"
            )
    command(_segment_users).add_argument("--n-segments", type=int, default=5)
    command(_train_segments, "segments")
    for job in (_assign_segments, _profile_segments, _recommend_by_segment):
        segmented = command(job)
        segmented.add_argument(
            "--segment-model", required=True, help="a folder that train-segments wrote"
        )
        if job is _recommend_by_segment:
            segmented.add_argument("--top-n", type=int, default=10)
    command(_load_uploads)
    command(_merge_changes)
    command(_publish_changes, model=True)
    stream = command(_stream, model=True)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
