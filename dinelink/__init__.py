"""Link food hygiene inspections to mapped restaurants and their public ratings using Spark."""
