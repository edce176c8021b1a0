"""The silver and gold models, and the jobs that build, release and maintain them."""
