"""Configure Hypothesis to run deterministically, with no deadlines because it shares the machine with Spark."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "beside-spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside-spark")
