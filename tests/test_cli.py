from quotelake.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"clean_snapshots", "correlation_matrix", "full_load", "price_view"} <= set(listed)
