"""Star schema models (staging, dimensions, facts and marts), defined as DataFrame transformations."""
