"""The nine standard reports, the job that saves them, and the dashboard's datasets."""
