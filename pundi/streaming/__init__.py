"""Reports kept current while documents arrive as streams or change in place."""
