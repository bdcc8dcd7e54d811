"""Item view analytics: rankings, trends and recommendations."""
