"""Page request analytics from web server access logs."""
