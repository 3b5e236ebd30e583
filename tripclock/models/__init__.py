"""Duration models: fitting with MLlib, scoring, attributions and storage."""
