"""Ad conversions: restate their value as margin and track uploaded adjustments."""
