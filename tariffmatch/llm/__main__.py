from tariffmatch import cli
from tariffmatch.llm import jobs

cli.main(jobs=cli.jobs_of(jobs))
