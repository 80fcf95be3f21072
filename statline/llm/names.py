"""Common given names by language and gender; each name stands in one list."""

from __future__ import annotations

_LISTS = (
    # English
    "Anna Barbara Catherine Charlotte Elizabeth Emily Hannah Jennifer Julia Margaret Patricia Sophie Susan Victoria Abigail Alexandra Alice Alison Amanda Amber Amelia Amy Andrea Angela Anita Ann Anne Annie April Ashley Audrey Ava Beatrice Becky Bethany Betty Beverly Bonnie Brenda Brittany Carol Caroline Carolyn Cheryl Chloe Christina Christine Cindy Claire Connie Courtney Crystal Cynthia Danielle Dawn Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith Eleanor Ella Ellen Emma Erin Esther Eva Evelyn Faith Florence Frances Gail Geraldine Gladys Gloria Grace Hazel Heather Heidi Helen Holly Hope Irene Isabella Isla Jacqueline Jane Janet Janice Jasmine Jean Jenny Jessica Jill Joan Joanna Joanne Joyce Judith Judy Julie Karen Kate Katherine Kathleen Kathryn Katie Kayla Kelly Kimberly Kristen Laura Lauren Leslie Lillian Lily Linda Lisa Lois Loretta Lori Louise Lucy Lynn Madison Maria Marie Marilyn Martha Mary Megan Melanie Melissa Mia Michelle Mildred Molly Nancy Natalie Nicole Nora Norma Olivia Pamela Paula Peggy Penelope Phyllis Rachel Rebecca Rita Robin Rosemary Rose Ruby Ruth Samantha Sandra Sara Sarah Sharon Sheila Shirley Sophia Stacy Stephanie Sylvia Tammy Teresa Theresa Tiffany Tina Tracy Valerie Vanessa Veronica Virginia Wendy Yvonne Zoe",
    "Andrew Benjamin Charles Christopher Daniel Edward George Matthew Michael Nicholas Richard Robert Thomas William Aaron Adam Adrian Alan Albert Alex Alexander Alfred Allen Andy Anthony Arthur Austin Barry Ben Bernard Bill Billy Bob Bobby Brad Bradley Brandon Brian Bruce Bryan Calvin Carl Chad Chris Christian Clarence Clifford Colin Connor Craig Curtis Dale Danny Darren Dave David Dean Dennis Derek Donald Douglas Dylan Earl Edgar Edwin Elijah Eric Ernest Ethan Eugene Evan Francis Frank Fred Frederick Gabriel Gareth Gary Gavin Geoffrey Gerald Gilbert Glenn Gordon Graham Grant Greg Gregory Harold Harry Harvey Henry Herbert Howard Hugh Ian Isaac Jack Jacob Jake James Jason Jeff Jeffrey Jeremy Jerry Jesse Jim Jimmy Joe Joel John Johnny Jonathan Jordan Joseph Joshua Justin Keith Kenneth Kevin Kyle Larry Lawrence Leonard Lewis Liam Logan Louis Lucas Luke Malcolm Marcus Mark Martin Mason Max Melvin Mike Mitchell Nathan Neil Nick Nigel Noah Norman Oliver Oscar Owen Patrick Paul Peter Philip Phillip Ralph Randy Raymond Roger Ronald Roy Russell Ryan Sam Samuel Scott Sean Sebastian Shane Shaun Simon Stanley Stephen Steve Steven Stuart Terry Theodore Tim Timothy Todd Tom Tony Travis Trevor Tyler Vernon Victor Vincent Walter Warren Wayne Will Zachary",
    # Russian
    "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Александра Алина Алла Анастасия Валентина Валерия Вера Вероника Виктория Галина Евгения Елизавета Ксения Лариса Любовь Людмила Марина Надежда Наталия Нина Оксана Полина София Тамара Юлия",
    "Александр Алексей Дмитрий Иван Михаил Николай Павел Пётр Сергей Юрий Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Григорий Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Роман Руслан Станислав Степан Фёдор",
    # Greek
    "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία Αγγελική Αλεξάνδρα Αναστασία Άννα Γεωργία Δέσποινα Δήμητρα Ειρήνη Ευαγγελία Ιωάννα Κωνσταντίνα Παναγιώτα Παρασκευή Χριστίνα",
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Αθανάσιος Αλέξανδρος Αναστάσιος Αντώνιος Βασίλειος Γιάννης Γιώργος Δημήτρης Ευάγγελος Κώστας Μιχαήλ Νίκος Παναγιώτης Σπυρίδων Χρήστος",
    # German
    "Angelika Anja Anke Annette Antje Astrid Bärbel Beate Bettina Birgit Brigitte Christa Christel Claudia Cornelia Dagmar Doreen Elfriede Elisabeth Elke Erika Franziska Frieda Gabriele Gerda Gertrud Gisela Greta Gudrun Hanna Heike Helga Hildegard Ilse Inge Ingeborg Ingrid Jana Johanna Jutta Karin Karla Katharina Kathrin Katja Katrin Kerstin Klara Kristin Lena Leonie Lieselotte Magdalena Manuela Margarete Marianne Marion Marlene Martina Mathilda Meike Monika Nadine Nadja Petra Regina Renate Rosemarie Roswitha Sabine Sabrina Sandy Sigrid Silke Simone Sonja Stefanie Susanne Svenja Tanja Ulrike Ursula Ute Waltraud Yasmin",
    "Achim Andreas Anton Armin Arnold Axel Bernd Bernhard Björn Carsten Christoph Clemens Detlef Dieter Dietmar Dirk Dominik Eberhard Egon Emil Erich Ernst Erwin Fabian Felix Ferdinand Florian Franz Friedrich Fritz Georg Gerd Gerhard Gottfried Günter Günther Gustav Hannes Hans Harald Hartmut Heinrich Heinz Helmut Hermann Holger Horst Hubert Ingo Jan Jens Joachim Jochen Johann Johannes Jonas Josef Jürgen Kai Karl Karsten Klaus Konrad Kurt Lars Lothar Ludwig Lukas Lutz Manfred Marcel Marco Markus Matthias Maximilian Moritz Norbert Olaf Otto Philipp Rainer Ralf Reiner Reinhard Rolf Rüdiger Rudolf Siegfried Stefan Steffen Sven Thorsten Tobias Torsten Udo Ulf Ulrich Uwe Volker Werner Wilhelm Wolfgang",
    # French
    "Adèle Agathe Agnès Alexia Aline Amandine Amélie Anaïs Annick Apolline Arlette Aurélie Aurore Béatrice Bénédicte Bernadette Brigitta Camille Capucine Carole Cécile Céline Chantal Clara Clémence Colette Corinne Delphine Dominique Élise Élodie Émilie Emmanuelle Estelle Fabienne Florine Françoise Geneviève Ghislaine Hélène Henriette Huguette Inès Isabelle Jeanne Jeannine Joséphine Josette Juliette Justine Laetitia Laure Laurence Léa Liliane Louane Lucie Ludivine Madeleine Manon Margaux Marguerite Marine Martine Mathilde Maud Mireille Monique Muriel Myriam Nathalie Noémie Océane Odette Pascale Paulette Pauline Perrine Raymonde Renée Romane Sandrine Séverine Simonne Solange Stéphanie Suzanne Sylvie Thérèse Valentine Véronique Virginie Viviane Yvette",
    "Adrien Alain Alexandre Alexis Amaury André Antoine Armand Arnaud Aurélien Baptiste Bastien Benoît Bertrand Bruno Cédric Christophe Claude Clément Cyril Damien Denis Didier Édouard Émile Emmanuel Étienne Fabien Fabrice François Frédéric Gaël Gaston Gautier Georges Gérard Gilles Grégory Guillaume Guy Henri Hervé Hugo Jacques Jérémy Jérôme Joël Julien Laurent Léo Loïc Luc Lucien Marc Mathieu Mathis Maurice Maxime Michel Nicolas Olivier Pascal Philippe Pierre Quentin Raphaël Régis Rémi Rémy René Robin Rodolphe Romain Sébastien Serge Stéphane Sylvain Théo Thibault Thierry Tristan Valentin Xavier Yann Yannick Yves",
    # Spanish
    "Adriana Alba Alejandra Alicia Amparo Ana Ángela Ángeles Antonia Araceli Asunción Aurora Beatriz Blanca Candela Carla Carlota Carmen Carolina Catalina Cecilia Concepción Consuelo Cristina Daniela Dolores Elena Elvira Encarnación Esperanza Estefanía Eugenia Fátima Fernanda Francisca Gabriela Guadalupe Inmaculada Irina Isabel Jimena Josefa Juana Laia Leticia Lidia Lorena Lourdes Lucía Luisa Luz Macarena Magda Manolita Margarita María Mariana Marisol Marta Mercedes Milagros Miriam Montserrat Natalia Nerea Noelia Nuria Olga Paloma Paola Patri Pilar Raquel Remedios Rocío Rosa Rosario Salomé Silvia Sofía Soledad Sonia Susana Valentina Verónica Ximena Yolanda",
    "Agustín Alberto Alejandro Alfonso Alfredo Álvaro Andrés Ángel Antonio Arturo Carlos César Cristian Cristóbal Diego Domingo Eduardo Emilio Enrique Ernesto Esteban Federico Felipe Fernando Francisco Gerardo Germán Gonzalo Gregorio Guillermo Gustavo Héctor Hernán Ignacio Iker Ismael Iván Jaime Javier Jesús Joaquín Jorge José Juan Julián Julio Leonardo Lorenzo Luis Manuel Marcos Mariano Mario Mateo Mauricio Miguel Moisés Nicolás Pablo Pedro Rafael Ramiro Ramón Raúl Ricardo Roberto Rodrigo Rogelio Rubén Salvador Samu Santiago Sergio Tomás Vicente",
)
_seen: set[str] = set()
GIVEN_NAMES = tuple(tuple(n for n in names.split() if not (n in _seen or _seen.add(n))) for names in _LISTS)
# Names that are also words or places; alone they name nobody.
AMBIGUOUS = frozenset(
    "Amber April Ashley Austin Crystal Dale Dawn Dean Earl Erin Faith Florence Frank Gail Grace Grant Hazel Heather Holly Hope Jasmine Jean Jordan Lily Madison Mark Mason Max "
    "Robin Rose Ruby Virginia Will Bill Любовь Вера Надежда Роман Ernst Reiner Aurore Capucine Marine Pierre Guy Claude Alba Amparo Asunción Aurora Blanca Candela Concepción "
    "Consuelo Dolores Encarnación Esperanza Luz Mercedes Milagros Pilar Remedios Rosa Rosario Soledad Salvador Domingo Santiago Ángel Ángeles Παρασκευή".split())
