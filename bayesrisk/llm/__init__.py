"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames with an id and a text column, runs
over whole tables and keeps its working set per task bounded.  Nothing else in
the library imports this sub-package.

* ``url_templates``     -- allow / block verdicts for urls from learned path templates.
* ``bpe_codec``         -- exact BPE encoding and decoding of texts of any length.
* ``token_counts``      -- token counts per text.
* ``passage_dedup``     -- removes passages that an earlier document already has.
* ``language_model``    -- stupid-backoff n-gram scores.
* ``site_quality``      -- document classifier combined with site and section posteriors.
* ``near_duplicates``   -- MinHash classes of near-duplicate documents.
* ``token_archive``     -- range-coded token-id tables.
* ``quality_rules``     -- per-document rules and verdicts per site.
* ``decontamination``   -- finds benchmark items inside documents.
* ``secret_scan``       -- finds credentials, scanning each content and rule once.
* ``prefix_trie``       -- distinct beginnings of conversations that branch off from each other.
* ``periodic_runs``     -- finds and cuts words that keep repeating in a cycle.
"""
