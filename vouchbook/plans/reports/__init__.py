"""Daily reports by city, sales manager and referrer, and their underlying metrics."""
