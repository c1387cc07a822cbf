"""Register the shared fixtures and the plugin that runs independent tests concurrently."""

pytest_plugins = ["tests.fixtures", "tests.side_by_side"]
