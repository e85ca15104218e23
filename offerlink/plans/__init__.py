"""Jobs that apply operators to workspace tables. Each job is safe to rerun."""
